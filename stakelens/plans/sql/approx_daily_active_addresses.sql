-- Per UTC day: transfers, distinct active addresses and distinct senders (exact).
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
)
SELECT date_trunc('day', block_time) AS day,
       count(*) FILTER (WHERE from_address = subject) AS transfers,
       count(DISTINCT subject) AS active_addresses,
       count(DISTINCT CASE WHEN from_address = subject THEN subject END) AS senders
FROM legs GROUP BY 1
