-- The 100 sender and recipient pairs that moved the most ETH.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
g AS (
    SELECT from_address, to_address, count(*) AS transfers, sum(value) AS total_wei,
           min(block_time) AS first_transfer, max(block_time) AS last_transfer
    FROM t GROUP BY 1, 2
),
k AS (SELECT *, row_number() OVER (ORDER BY total_wei DESC, from_address ASC, to_address ASC NULLS LAST) AS rank FROM g)
SELECT from_address, to_address, transfers, total_wei, round((CAST(CAST(total_wei AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS total_eth,
       first_transfer, last_transfer, rank
FROM k WHERE rank <= 100
