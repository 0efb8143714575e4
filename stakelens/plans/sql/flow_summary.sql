-- Inflow, outflow, net flow, gas and active span per address with a value transfer.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
),
f AS (
    SELECT subject, count(*) AS transfers,
           sum(CASE WHEN to_address = subject THEN 1 ELSE 0 END)::BIGINT AS inbound,
           sum(CASE WHEN to_address = subject THEN value ELSE 0 END) AS received,
           sum(CASE WHEN from_address = subject THEN 1 ELSE 0 END)::BIGINT AS outbound,
           sum(CASE WHEN from_address = subject THEN value ELSE 0 END) AS sent,
           sum(CASE WHEN to_address = subject THEN value ELSE -value END) AS net,
           sum(CASE WHEN from_address = subject THEN CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) ELSE 0 END) AS gas,
           min(block_time) AS first_transfer, max(block_time) AS last_transfer
    FROM legs GROUP BY 1
)
SELECT subject, transfers, inbound, round((CAST(CAST(received AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS received_eth,
       round((CAST(CAST(received AS VARCHAR) AS DOUBLE) / 1e18 / NULLIF(inbound, 0)) * 10000.0) / 10000.0 AS avg_inbound_eth,
       outbound, round((CAST(CAST(sent AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS sent_eth,
       round((CAST(CAST(sent AS VARCHAR) AS DOUBLE) / 1e18 / NULLIF(outbound, 0)) * 10000.0) / 10000.0 AS avg_outbound_eth,
       round((CAST(CAST(net AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS net_flow_eth, round((CAST(CAST(gas AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS gas_eth,
       first_transfer, last_transfer, date_sub('day', first_transfer, last_transfer) AS days_active
FROM f
