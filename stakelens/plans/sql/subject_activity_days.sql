-- Per staking subject: distinct active UTC days by kind, with first and last activity.
WITH t AS (SELECT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
),
a AS (
    SELECT withdrawal_address AS subject, block_time, 'd' AS kind FROM deposits
    UNION ALL SELECT address, block_time, 'w' FROM withdrawals
    UNION ALL SELECT subject, block_time, 't' FROM legs
)
SELECT subject,
       count(DISTINCT date_trunc('day', block_time)) FILTER (WHERE kind = 'd') AS deposit_days,
       count(DISTINCT date_trunc('day', block_time)) FILTER (WHERE kind = 'w') AS withdrawal_days,
       count(DISTINCT date_trunc('day', block_time)) FILTER (WHERE kind = 't') AS transfer_days,
       count(DISTINCT date_trunc('day', block_time)) AS active_days,
       min(block_time) AS first_seen, max(block_time) AS last_seen
FROM a GROUP BY 1
HAVING count(*) FILTER (WHERE kind IN ('d', 'w')) > 0
