-- Transfer counts and value by recipient type.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0)
SELECT CASE WHEN to_address = unhex('00000000219ab540356cbb839cbe05303d7705fa') THEN 'Beacon Deposit Contract' WHEN to_address = unhex('0000000000000000000000000000000000000000') THEN 'Burn Address' ELSE 'Regular Address' END AS counterparty_type, count(*) AS transfers, count(DISTINCT from_address) AS senders,
       round((CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS total_eth, round((CAST(CAST(sum(CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS gas_eth
FROM t GROUP BY 1
