-- Network-wide rewards per UTC day with the running total.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
daily AS (
    SELECT date_trunc('day', block_time) AS day, count(*) AS reward_events,
           count(DISTINCT validator_index) AS validators, count(DISTINCT address) AS subjects,
           sum(amount)::BIGINT AS rewards_gwei
    FROM w WHERE amount < 1000000000 GROUP BY 1
)
SELECT day, reward_events, validators, subjects, rewards_gwei,
       round((CAST(rewards_gwei AS DOUBLE) / 1e9 / NULLIF(validators, 0)) * 1000000.0) / 1000000.0 AS per_validator_eth,
       (sum(rewards_gwei) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_gwei
FROM daily
