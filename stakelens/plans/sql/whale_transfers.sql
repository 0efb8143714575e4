-- Every successful transfer of at least 10,000 ETH.
SELECT DISTINCT tx_hash, block_time, from_address, to_address,
       round((CAST(CAST(value AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS value_eth, round((CAST(CAST(CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) AS VARCHAR) AS DOUBLE) / 1e18) * 1000000.0) / 1000000.0 AS gas_eth,
       CASE WHEN to_address = unhex('00000000219ab540356cbb839cbe05303d7705fa') THEN 'Beacon Deposit Contract' WHEN to_address = unhex('0000000000000000000000000000000000000000') THEN 'Burn Address' ELSE 'Regular Address' END AS recipient_type
FROM eth_transactions
WHERE success AND value >= CAST('10000000000000000000000' AS DECIMAL(38,0))
