-- For every subject, its 30 largest counterparty and direction pairs by value.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
),
g AS (
    SELECT subject, CASE WHEN from_address = subject THEN to_address ELSE from_address END AS cp,
           CASE WHEN from_address = subject THEN 'SENT' ELSE 'RECEIVED' END AS direction,
           count(*) AS transfers, sum(value) AS total, min(block_time) AS first_transfer, max(block_time) AS last_transfer
    FROM legs GROUP BY 1, 2, 3
),
k AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY total DESC, cp ASC NULLS LAST, direction ASC) AS rn FROM g)
SELECT subject, CASE WHEN cp IS NULL THEN NULL ELSE '0x' || lower(hex(cp)) END AS counterparty, direction, transfers,
       round((CAST(CAST(total AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS total_eth, round((CAST(CAST(total AS VARCHAR) AS DOUBLE) / 1e18 / transfers) * 10000.0) / 10000.0 AS avg_eth,
       first_transfer, last_transfer, CASE WHEN cp = unhex('00000000219ab540356cbb839cbe05303d7705fa') THEN 'Beacon Deposit Contract' WHEN cp = unhex('0000000000000000000000000000000000000000') THEN 'Burn Address' ELSE 'Regular Address' END AS counterparty_type
FROM k WHERE rn <= 30
