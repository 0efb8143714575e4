-- Estimated APR per subject at the end of each month with a reward.
WITH d AS (SELECT DISTINCT * FROM deposits), w AS (SELECT DISTINCT * FROM withdrawals),
months AS (
    SELECT DISTINCT address AS subject, date_trunc('month', block_time) AS month
    FROM w WHERE amount < 1000000000
),
firsts AS (SELECT address AS subject, min(block_time) AS first_reward FROM w WHERE amount < 1000000000 GROUP BY 1),
m AS (
    SELECT mo.subject, mo.month, mo.month + INTERVAL 1 MONTH AS cutoff, f.first_reward,
           (SELECT sum(amount_staked) FROM d WHERE d.withdrawal_address = mo.subject AND d.block_time < mo.month + INTERVAL 1 MONTH) AS staked,
           (SELECT CAST(sum(amount) AS DOUBLE) / 1e9 FROM w WHERE w.address = mo.subject AND w.amount < 1000000000
                AND w.block_time < mo.month + INTERVAL 1 MONTH) AS rewards
    FROM months mo JOIN firsts f ON f.subject = mo.subject
),
a AS (
    SELECT *, rewards / NULLIF(staked, 0) * 365.25 / greatest(date_sub('day', first_reward, cutoff), 1) * 100 AS apr FROM m
)
SELECT subject, month, round((staked) * 100.0) / 100.0 AS staked_eth, round((rewards) * 10000.0) / 10000.0 AS rewards_eth, round((apr) * 100.0) / 100.0 AS apr_pct,
       CASE WHEN apr > 5 THEN 'Excellent (Above 5% APR)' WHEN apr > 3 THEN 'Good (3-5% APR)' ELSE 'Below Average (Under 3%)' END AS rating
FROM a
