-- The 100 senders that spent the most gas on value transfers.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
g AS (
    SELECT from_address AS sender, count(*) AS transfers, CAST(sum(CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT)) AS DECIMAL(38,0)) AS gas_wei,
           sum(gas_price) AS price_sum
    FROM t GROUP BY 1
),
k AS (SELECT *, row_number() OVER (ORDER BY gas_wei DESC, sender ASC) AS rank FROM g)
SELECT sender, transfers, gas_wei, round((CAST(CAST(gas_wei AS VARCHAR) AS DOUBLE) / 1e18) * 1000000.0) / 1000000.0 AS gas_eth,
       round((CAST(CAST(price_sum AS VARCHAR) AS DOUBLE) / 1e9 / transfers) * 100.0) / 100.0 AS avg_gas_price_gwei, rank
FROM k WHERE rank <= 100
