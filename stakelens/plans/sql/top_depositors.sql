-- The 100 depositor addresses with the largest stake.
WITH d AS (SELECT DISTINCT * FROM deposits),
g AS (
    SELECT tx_from AS depositor, count(*) AS deposits, sum(amount_staked) AS staked,
           count(DISTINCT withdrawal_address) AS beneficiaries, count(DISTINCT entity) AS entities,
           min(block_time) AS first_deposit, max(block_time) AS last_deposit
    FROM d GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY staked DESC NULLS LAST, depositor ASC) AS rank FROM g)
SELECT depositor, deposits, round((staked) * 10000.0) / 10000.0 AS staked_eth, beneficiaries, entities, first_deposit, last_deposit, rank
FROM r WHERE rank <= 100
