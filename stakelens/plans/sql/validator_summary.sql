-- Per subject: validators, exits and per-validator averages.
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
vs AS (
    SELECT subject, count(*) AS validators,
           sum(CASE WHEN peak_gwei >= 30000000000 THEN 1 ELSE 0 END)::BIGINT AS exited,
           sum(CASE WHEN peak_gwei < 30000000000 THEN 1 ELSE 0 END)::BIGINT AS active,
           avg(withdrawals) AS avg_withdrawals,
           CAST(sum(rewards_gwei) AS DOUBLE) / (count(*) * 1e9) AS avg_rewards,
           CAST(sum(rewards_gwei) AS DOUBLE) / 1e9 AS rewards,
           min(first_activity) AS first_activity, max(last_activity) AS last_activity,
           avg(date_sub('day', first_activity, last_activity)) AS avg_days
    FROM r GROUP BY 1
)
SELECT subject, validators, exited, active, round((avg_withdrawals) * 10.0) / 10.0 AS avg_withdrawals, round((avg_rewards) * 1000000.0) / 1000000.0 AS avg_rewards_eth,
       round((rewards) * 100.0) / 100.0 AS rewards_eth, first_activity, last_activity, round(avg_days) AS avg_days_active
FROM vs
