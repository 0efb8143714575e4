-- Six-band histogram of each subject's transfer sizes with each band's share of volume.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
),
b AS (
    SELECT subject, value,
           CASE WHEN value < CAST('100000000000000000000' AS DECIMAL(38,0)) THEN '50 – 100 ETH'
                WHEN value < CAST('500000000000000000000' AS DECIMAL(38,0)) THEN '100 – 500 ETH'
                WHEN value < CAST('1000000000000000000000' AS DECIMAL(38,0)) THEN '500 – 1,000 ETH'
                WHEN value < CAST('5000000000000000000000' AS DECIMAL(38,0)) THEN '1,000 – 5,000 ETH'
                WHEN value < CAST('10000000000000000000000' AS DECIMAL(38,0)) THEN '5,000 – 10,000 ETH'
                ELSE '> 10,000 ETH' END AS size_band
    FROM legs
),
g AS (SELECT subject, size_band, count(*) AS transfers, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / 1e18 AS total FROM b GROUP BY 1, 2)
SELECT subject, size_band, transfers, round((total) * 100.0) / 100.0 AS total_eth, round((total / transfers) * 10000.0) / 10000.0 AS avg_eth,
       round((total / NULLIF(sum(total) OVER (PARTITION BY subject), 0) * 100) * 100.0) / 100.0 AS volume_pct
FROM g
