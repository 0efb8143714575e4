-- Per subject, the ten validators with the highest rewards.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
r AS (
    SELECT address AS subject, validator_index,
           count(*) AS withdrawals,
           sum(amount)::BIGINT AS withdrawn_gwei,
           sum(CASE WHEN amount < 1000000000 THEN amount ELSE 0 END)::BIGINT AS rewards_gwei,
           max(amount) AS peak_gwei,
           min(block_time) AS first_activity,
           max(block_time) AS last_activity
    FROM w GROUP BY 1, 2
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY rewards_gwei DESC, validator_index ASC) AS rn,
           date_sub('day', first_activity, last_activity) + 1 AS days_active,
           CAST(rewards_gwei AS DOUBLE) / 1e9 AS rewards
    FROM r WHERE rewards_gwei > 0
)
SELECT subject, validator_index, round((rewards) * 1000000.0) / 1000000.0 AS rewards_eth, withdrawals, days_active,
       round((rewards / days_active * 365.25) * 1000000.0) / 1000000.0 AS annualized_eth,
       round((rewards / 32.0 * 100) * 10000.0) / 10000.0 AS rewards_roi_pct,
       CASE WHEN peak_gwei >= 30000000000 THEN 'EXITED' ELSE 'ACTIVE' END AS status,
       first_activity, last_activity
FROM k WHERE rn <= 10
