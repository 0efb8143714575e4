-- Per validator: gaps between consecutive reward sweeps and their order statistics.
WITH w AS (SELECT DISTINCT * FROM withdrawals WHERE amount < 1000000000),
o AS (
    SELECT address AS subject, validator_index, block_time,
           lag(block_time) OVER (PARTITION BY address, validator_index ORDER BY block_time) AS prev
    FROM w
),
g AS (
    SELECT subject, validator_index, block_time, (epoch_us(block_time) - epoch_us(prev)) / 86400000000.0 AS gap_days
    FROM o WHERE prev IS NOT NULL
),
s AS (
    SELECT subject, validator_index, count(*) AS gaps,
           percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_days) AS median_gap_days,
           percentile_disc(0.95) WITHIN GROUP (ORDER BY gap_days) AS p95_gap_days,
           max(gap_days) AS max_gap_days, arg_max(gap_days, block_time) AS last_gap_days
    FROM g GROUP BY 1, 2
)
SELECT *, last_gap_days > 2 * median_gap_days AS slowing FROM s
