-- Validators started, exited and active at each month end, every month of the span.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
v AS (
    SELECT address, validator_index, min(block_time) AS start_time,
           min(block_time) FILTER (WHERE amount >= 30000000000) AS exit_time, max(block_time) AS last_time
    FROM w GROUP BY 1, 2
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_time)), date_trunc('month', max(last_time)), INTERVAL 1 MONTH)) AS month
    FROM v
)
SELECT m.month,
       (SELECT count(*) FROM v WHERE v.start_time < m.month + INTERVAL 1 MONTH) AS started,
       (SELECT count(*) FROM v WHERE v.exit_time < m.month + INTERVAL 1 MONTH) AS exited,
       (SELECT count(*) FROM v WHERE v.start_time < m.month + INTERVAL 1 MONTH)
         - (SELECT count(*) FROM v WHERE v.exit_time < m.month + INTERVAL 1 MONTH) AS active,
       (SELECT count(*) FROM v WHERE date_trunc('month', v.start_time) = m.month) AS new_validators,
       (SELECT count(*) FROM v WHERE date_trunc('month', v.exit_time) = m.month) AS new_exits
FROM months m
