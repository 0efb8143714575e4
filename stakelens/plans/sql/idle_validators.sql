-- Validators below 30 ETH whose last withdrawal before 2026-07-01 is over 30 days old.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
g AS (
    SELECT address AS subject, validator_index, max(amount) AS peak,
           max(block_time) FILTER (WHERE block_time < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS last_activity,
           count(*) FILTER (WHERE block_time < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS withdrawals,
           coalesce(sum(amount) FILTER (WHERE block_time < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND amount < 1000000000), 0)::BIGINT AS rewards_gwei
    FROM w GROUP BY 1, 2
)
SELECT subject, validator_index, last_activity, date_sub('day', last_activity, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS idle_days_count,
       withdrawals, rewards_gwei
FROM g
WHERE peak < 30000000000 AND last_activity IS NOT NULL AND last_activity < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY
