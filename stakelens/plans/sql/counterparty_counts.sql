-- Per subject: distinct recipients it sent to and senders it received from.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
)
SELECT subject,
       count(DISTINCT CASE WHEN from_address = subject THEN to_address END) AS sent_to,
       count(DISTINCT CASE WHEN to_address = subject THEN from_address END) AS received_from,
       count(DISTINCT CASE WHEN from_address = subject THEN to_address ELSE from_address END) AS counterparties,
       count(*) FILTER (WHERE from_address = subject AND to_address IS NULL) AS null_recipient_transfers
FROM legs GROUP BY 1
