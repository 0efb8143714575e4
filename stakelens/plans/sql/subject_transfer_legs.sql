-- Each value transfer once per address at either end.
WITH t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
)
SELECT tx_hash, subject, block_time,
       CASE WHEN from_address = subject THEN 'SENT' ELSE 'RECEIVED' END AS direction,
       CASE WHEN from_address = subject THEN to_address ELSE from_address END AS counterparty,
       value,
       CASE WHEN to_address = subject THEN value ELSE -value END AS signed_wei,
       CAST(CASE WHEN from_address = subject THEN CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) ELSE 0 END AS DECIMAL(38,0)) AS gas_wei,
       CASE WHEN CASE WHEN from_address = subject THEN to_address ELSE from_address END = unhex('00000000219ab540356cbb839cbe05303d7705fa') THEN 'Beacon Deposit Contract' WHEN CASE WHEN from_address = subject THEN to_address ELSE from_address END = unhex('0000000000000000000000000000000000000000') THEN 'Burn Address' ELSE 'Regular Address' END AS counterparty_type
FROM legs
