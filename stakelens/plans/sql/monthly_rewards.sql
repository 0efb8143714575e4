-- Rewards per subject and month with cumulative gwei.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
m AS (
    SELECT address AS subject, date_trunc('month', block_time) AS month, count(*) AS reward_events,
           count(DISTINCT validator_index) AS validators, sum(amount)::BIGINT AS rewards_gwei
    FROM w WHERE amount < 1000000000 GROUP BY 1, 2
)
SELECT subject, month, reward_events, validators, rewards_gwei,
       (sum(rewards_gwei) OVER (PARTITION BY subject ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_gwei,
       round((CAST(rewards_gwei AS DOUBLE) / 1e9 / NULLIF(validators, 0)) * 1000000.0) / 1000000.0 AS per_validator_eth
FROM m
