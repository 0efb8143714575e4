-- All validators by UTC quarter of first withdrawal.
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
)
SELECT date_trunc('quarter', first_activity) AS cohort, count(*) AS validators, count(DISTINCT subject) AS subjects,
       sum(CASE WHEN peak_gwei >= 30000000000 THEN 1 ELSE 0 END)::BIGINT AS exited,
       sum(CASE WHEN peak_gwei < 30000000000 THEN 1 ELSE 0 END)::BIGINT AS active,
       round((CAST(sum(rewards_gwei) AS DOUBLE) / 1e9) * 100.0) / 100.0 AS rewards_eth,
       round((CAST(sum(rewards_gwei) AS DOUBLE) / (count(*) * 1e9)) * 1000000.0) / 1000000.0 AS avg_rewards_eth,
       round((avg(withdrawals)) * 10.0) / 10.0 AS avg_withdrawals,
       round((CAST(sum(rewards_gwei) AS DOUBLE) / (count(*) * 1e9) / 32.0 * 100) * 10000.0) / 10000.0 AS avg_roi_pct
FROM r GROUP BY 1
