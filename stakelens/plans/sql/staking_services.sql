-- Stake per subject, service and category, with the share of the subject's stake.
WITH d AS (SELECT DISTINCT * FROM deposits),
g AS (
    SELECT withdrawal_address AS subject, coalesce(entity, 'Direct Deposit') AS entity,
           coalesce(entity_category, 'Unknown') AS category,
           count(*) AS deposits, sum(amount_staked) AS staked, avg(amount_staked) AS avg_dep,
           count(DISTINCT tx_from) AS depositors, min(block_time) AS first_deposit, max(block_time) AS last_deposit
    FROM d GROUP BY 1, 2, 3
)
SELECT subject, entity, category, deposits, round((staked) * 100.0) / 100.0 AS staked_eth, round((avg_dep) * 100.0) / 100.0 AS avg_deposit_eth,
       depositors, first_deposit, last_deposit,
       round((staked / NULLIF(sum(staked) OVER (PARTITION BY subject), 0) * 100) * 100.0) / 100.0 AS stake_pct
FROM g
