-- Daily rewards with 7- and 30-calendar-day averages (empty days count as 0).
WITH w AS (SELECT DISTINCT * FROM withdrawals),
daily AS (
    SELECT address AS subject, date_trunc('day', block_time) AS day, sum(amount) AS gwei
    FROM w WHERE amount < 1000000000 GROUP BY 1, 2
)
SELECT a.subject, a.day, round((CAST(a.gwei AS DOUBLE) / 1e9) * 1000000.0) / 1000000.0 AS rewards_eth,
       round((CAST(sum(b.gwei) FILTER (WHERE b.day > a.day - INTERVAL 7 DAY) AS DOUBLE) / 1e9 / 7) * 1000000.0) / 1000000.0 AS avg_7d,
       round((CAST(sum(b.gwei) AS DOUBLE) / 1e9 / 30) * 1000000.0) / 1000000.0 AS avg_30d
FROM daily a JOIN daily b
  ON b.subject = a.subject AND b.day <= a.day AND b.day > a.day - INTERVAL 30 DAY
GROUP BY a.subject, a.day, a.gwei
