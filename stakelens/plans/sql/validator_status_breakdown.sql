-- Per subject, validators in four lifecycle classes.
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
s AS (
    SELECT *, CASE WHEN peak_gwei >= 32500000000 THEN 'Fully Exited (32+ ETH)'
                   WHEN peak_gwei >= 16000000000 THEN 'Partial Exit (16-32 ETH)'
                   WHEN rewards_gwei > 0 AND peak_gwei < 16000000000 THEN 'Active (Earning Rewards)'
                   ELSE 'Other Status' END AS status
    FROM r
)
SELECT subject, status, count(*) AS validators,
       round((CAST(sum(withdrawn_gwei) AS DOUBLE) / (count(*) * 1e9)) * 10000.0) / 10000.0 AS avg_withdrawn_eth,
       round((CAST(sum(rewards_gwei) AS DOUBLE) / (count(*) * 1e9)) * 1000000.0) / 1000000.0 AS avg_rewards_eth,
       round((CAST(sum(withdrawn_gwei) AS DOUBLE) / 1e9) * 100.0) / 100.0 AS withdrawn_eth,
       round((CAST(sum(rewards_gwei) AS DOUBLE) / 1e9) * 100.0) / 100.0 AS rewards_eth,
       round((avg(withdrawals)) * 10.0) / 10.0 AS avg_withdrawals,
       min(first_activity) AS first_activity, max(last_activity) AS last_activity
FROM s GROUP BY 1, 2
