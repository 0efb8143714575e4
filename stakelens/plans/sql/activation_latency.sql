-- Whole days from an address's first deposit to its first reward sweep, by month of first deposit.
WITH fd AS (SELECT withdrawal_address AS subject, min(block_time) AS first_deposit FROM deposits GROUP BY 1),
fr AS (SELECT address AS subject, min(block_time) AS first_reward FROM withdrawals WHERE amount < 1000000000 GROUP BY 1),
p AS (
    SELECT date_trunc('month', fd.first_deposit) AS month,
           CASE WHEN fr.first_reward >= fd.first_deposit THEN date_sub('day', fd.first_deposit, fr.first_reward) END AS days
    FROM fd LEFT JOIN fr USING (subject)
),
ranked AS (
    SELECT month, days, row_number() OVER (PARTITION BY month ORDER BY days) AS rn,
           count(days) OVER (PARTITION BY month) AS n
    FROM p WHERE days IS NOT NULL
),
med AS (SELECT month, min(days) AS median_days FROM ranked WHERE rn = CAST(ceil(n / 2.0) AS BIGINT) GROUP BY 1)
SELECT CAST(p.month AS TIMESTAMP) AS month, count(*) AS beneficiaries, count(p.days) AS rewarded, med.median_days,
       round(avg(p.days) * 100.0) / 100.0 AS mean_days
FROM p LEFT JOIN med USING (month)
GROUP BY p.month, med.median_days
