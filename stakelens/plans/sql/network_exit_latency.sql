-- Per month of exit: exits, exits after a sweep, lower median and mean days from last sweep to exit.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
e AS (
    SELECT address AS subject, validator_index, block_time AS exit_time, amount AS exit_gwei,
           row_number() OVER (PARTITION BY address, validator_index ORDER BY block_time ASC, amount DESC) AS rn
    FROM w WHERE amount >= 30000000000
),
x AS (SELECT subject, validator_index, exit_time, exit_gwei FROM e WHERE rn = 1),
s AS (
    SELECT x.subject, x.validator_index, count(*) AS sweeps, max(w.block_time) AS last_sweep, sum(w.amount) AS rewards
    FROM x JOIN w ON w.address = x.subject AND w.validator_index = x.validator_index
    WHERE w.amount < 1000000000 AND w.block_time < x.exit_time
    GROUP BY 1, 2
),
l AS (
SELECT x.subject, x.validator_index, x.exit_time, x.exit_gwei, s.last_sweep,
       coalesce(s.sweeps, 0) AS sweeps_before_exit, coalesce(s.rewards, 0)::BIGINT AS rewards_before_exit_gwei,
       date_sub('day', s.last_sweep, x.exit_time) AS days_since_last_sweep
FROM x LEFT JOIN s ON s.subject = x.subject AND s.validator_index = x.validator_index
)
SELECT date_trunc('month', exit_time) AS month, count(*) AS exits, count(last_sweep) AS exits_after_sweep,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY days_since_last_sweep) FILTER (WHERE days_since_last_sweep IS NOT NULL) AS median_days,
       round(avg(days_since_last_sweep) * 100.0) / 100.0 AS mean_days
FROM l GROUP BY 1
