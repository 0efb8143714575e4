WITH tx AS (SELECT DISTINCT * FROM eth_transactions), entries AS (
  SELECT address, block_time, amount::DECIMAL(38,0) * 1000000000 AS withdrawn, 0 AS received, 0 AS sent, 0 AS fees
  FROM (SELECT DISTINCT * FROM withdrawals)
  UNION ALL SELECT to_address, block_time, 0, value, 0, 0 FROM tx WHERE success AND value > 0 AND to_address IS NOT NULL
  UNION ALL SELECT from_address, block_time, 0, 0, CASE WHEN success THEN value ELSE 0 END, gas_used * gas_price FROM tx
), days AS (
  SELECT address, date_trunc('day', block_time) AS day, sum(withdrawn) AS withdrawn_wei, sum(received) AS received_wei,
    sum(sent) AS sent_wei, sum(fees) AS fees_wei
  FROM entries GROUP BY ALL
)
SELECT *, sum(withdrawn_wei + received_wei - sent_wei - fees_wei) OVER (PARTITION BY address ORDER BY day) AS balance_wei FROM days
