-- Per month: transactions, failures, zero-value calls and gas paid.
WITH x AS (SELECT DISTINCT * FROM eth_transactions)
SELECT date_trunc('month', block_time) AS month, count(*) AS transactions,
       count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE value = 0) AS zero_value,
       count(*) FILTER (WHERE success AND value > 0) AS transfers,
       CAST(sum(CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT)) AS DECIMAL(38,0)) AS gas_wei,
       CAST(coalesce(sum(CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT)) FILTER (WHERE success AND value > 0), 0) AS DECIMAL(38,0)) AS transfer_gas_wei,
       round((CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / 1e9 / count(*)) * 100.0) / 100.0 AS avg_gas_price_gwei
FROM x GROUP BY 1
