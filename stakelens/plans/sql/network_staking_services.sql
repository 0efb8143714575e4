-- Network-wide stake per service and category, with market share.
WITH d AS (SELECT DISTINCT * FROM deposits),
g AS (
    SELECT coalesce(entity, 'Direct Deposit') AS entity, coalesce(entity_category, 'Unknown') AS category,
           count(*) AS deposits, sum(amount_staked) AS staked, avg(amount_staked) AS avg_dep,
           count(DISTINCT tx_from) AS depositors, count(DISTINCT withdrawal_address) AS subjects,
           min(block_time) AS first_deposit, max(block_time) AS last_deposit
    FROM d GROUP BY 1, 2
)
SELECT entity, category, deposits, round((staked) * 100.0) / 100.0 AS staked_eth, round((avg_dep) * 100.0) / 100.0 AS avg_deposit_eth,
       depositors, subjects, first_deposit, last_deposit,
       round((staked / NULLIF(sum(staked) OVER (), 0) * 100) * 100.0) / 100.0 AS stake_pct
FROM g
