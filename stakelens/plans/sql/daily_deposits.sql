-- Deposits per subject and UTC day with the running total staked.
WITH d AS (SELECT DISTINCT * FROM deposits),
daily AS (
    SELECT withdrawal_address AS subject, date_trunc('day', block_time) AS day,
           count(*) AS deposits, sum(amount_staked) AS staked, count(DISTINCT tx_from) AS depositors
    FROM d GROUP BY 1, 2
)
SELECT subject, day, deposits, round((staked) * 10000.0) / 10000.0 AS staked_eth, depositors,
       round((sum(staked) OVER (PARTITION BY subject ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) * 100.0) / 100.0 AS cumulative_eth
FROM daily
