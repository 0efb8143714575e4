-- Monthly deposits against the calendar month before and the same month a year earlier.
WITH d AS (SELECT DISTINCT * FROM deposits),
m AS (
    SELECT withdrawal_address AS subject, date_trunc('month', block_time) AS month, sum(amount_staked) AS staked
    FROM d GROUP BY 1, 2
),
j AS (
    SELECT m.*, p.staked AS prev, y.staked AS prev_year
    FROM m
    LEFT JOIN m p ON p.subject = m.subject AND p.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN m y ON y.subject = m.subject AND y.month = m.month - INTERVAL 12 MONTH
)
SELECT subject, month, round((staked) * 100.0) / 100.0 AS staked_eth, prev AS prev_month_eth,
       round(((staked - prev) / NULLIF(prev, 0) * 100) * 100.0) / 100.0 AS mom_growth_pct,
       prev_year AS prev_year_eth,
       round(((staked - prev_year) / NULLIF(prev_year, 0) * 100) * 100.0) / 100.0 AS yoy_growth_pct
FROM j
