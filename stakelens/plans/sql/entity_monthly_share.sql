-- Each service's share of the stake deposited in each month, ranked within the month.
WITH d AS (SELECT DISTINCT * FROM deposits),
g AS (
    SELECT date_trunc('month', block_time) AS month, coalesce(entity, 'Direct Deposit') AS entity,
           count(*) AS deposits, sum(amount_staked) AS staked
    FROM d GROUP BY 1, 2
)
SELECT month, entity, deposits, round((staked) * 10000.0) / 10000.0 AS staked_eth,
       round((staked / NULLIF(sum(staked) OVER (PARTITION BY month), 0) * 100) * 100.0) / 100.0 AS month_share_pct,
       row_number() OVER (PARTITION BY month ORDER BY staked DESC NULLS LAST, entity ASC) AS rank
FROM g
