-- The 100 validators with the highest lifetime rewards.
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
    SELECT *, row_number() OVER (ORDER BY rewards_gwei DESC, validator_index ASC) AS rank,
           date_sub('day', first_activity, last_activity) + 1 AS days_active
    FROM r WHERE rewards_gwei > 0
)
SELECT validator_index, subject, rewards_gwei, withdrawals, days_active,
       round((CAST(rewards_gwei AS DOUBLE) / 1e9 / days_active * 365.25) * 1000000.0) / 1000000.0 AS annualized_eth,
       CASE WHEN peak_gwei >= 30000000000 THEN 'EXITED' ELSE 'ACTIVE' END AS status, rank
FROM k WHERE rank <= 100
