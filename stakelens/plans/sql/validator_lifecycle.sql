-- Per validator: first activity, exit time, both exit classes and withdrawals after the exit.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
g AS (
    SELECT address AS subject, validator_index, min(block_time) AS first_activity, max(block_time) AS last_activity,
           min(block_time) FILTER (WHERE amount >= 30000000000) AS exit_time, max(amount) AS peak,
           sum(CASE WHEN amount < 1000000000 THEN amount ELSE 0 END) AS rewards
    FROM w GROUP BY 1, 2
)
SELECT g.subject, g.validator_index, first_activity, last_activity, exit_time,
       CASE WHEN exit_time IS NULL THEN NULL
            ELSE (SELECT count(*) FROM w WHERE w.address = g.subject AND w.validator_index = g.validator_index
                  AND w.block_time > g.exit_time) END AS after_exit,
       CASE WHEN peak >= 30000000000 THEN 'EXITED' ELSE 'ACTIVE' END AS exit_status,
       CASE WHEN peak >= 32500000000 THEN 'Fully Exited (32+ ETH)'
            WHEN peak >= 16000000000 THEN 'Partial Exit (16-32 ETH)'
            WHEN rewards > 0 THEN 'Active (Earning Rewards)'
            ELSE 'Other Status' END AS lifecycle_status
FROM g
