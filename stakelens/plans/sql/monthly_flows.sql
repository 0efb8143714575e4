-- Per subject and month: counts, flows, net flow, mean gas price and gas cost.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
)
SELECT subject, date_trunc('month', block_time) AS month, count(*) AS transfers,
       sum(CASE WHEN to_address = subject THEN 1 ELSE 0 END)::BIGINT AS inbound,
       round((CAST(CAST(sum(CASE WHEN to_address = subject THEN value ELSE 0 END) AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS received_eth,
       sum(CASE WHEN from_address = subject THEN 1 ELSE 0 END)::BIGINT AS outbound,
       round((CAST(CAST(sum(CASE WHEN from_address = subject THEN value ELSE 0 END) AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS sent_eth,
       round((CAST(CAST(sum(CASE WHEN to_address = subject THEN value ELSE -value END) AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS net_flow_eth,
       round((CAST(CAST(sum(CASE WHEN from_address = subject THEN gas_price END) AS VARCHAR) AS DOUBLE) / 1e9 / NULLIF(count(CASE WHEN from_address = subject THEN 1 END), 0)) * 100.0) / 100.0 AS avg_gas_price_gwei,
       round((CAST(CAST(sum(CASE WHEN from_address = subject THEN CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) ELSE 0 END) AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS gas_eth
FROM legs GROUP BY 1, 2
