-- Network-wide deposits per UTC day with the running total staked.
WITH d AS (SELECT DISTINCT * FROM deposits),
daily AS (
    SELECT date_trunc('day', block_time) AS day, count(*) AS deposits, sum(amount_staked) AS staked,
           count(DISTINCT tx_from) AS depositors, count(DISTINCT withdrawal_address) AS subjects
    FROM d GROUP BY 1
)
SELECT day, deposits, round((staked) * 10000.0) / 10000.0 AS staked_eth, depositors, subjects,
       round((sum(staked) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) * 100.0) / 100.0 AS cumulative_eth
FROM daily
