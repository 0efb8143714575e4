WITH tx AS (
  SELECT DISTINCT tx_hash, block_time, from_address, to_address, value FROM eth_transactions WHERE success AND value > 0
)
SELECT withdrawal_address AS address, block_time, 'DEPOSIT' AS kind, deposit_index::VARCHAR AS reference, tx_from AS counterparty,
  CASE WHEN isfinite(amount_staked) THEN round(amount_staked * 1e9)::DECIMAL(38,0) * 1000000000 END AS amount_wei
FROM (SELECT DISTINCT * FROM deposits)
UNION ALL
SELECT address, block_time, 'WITHDRAWAL', withdrawal_index::VARCHAR, NULL, amount::DECIMAL(38,0) * 1000000000
FROM (SELECT DISTINCT * FROM withdrawals)
UNION ALL SELECT from_address, block_time, 'SENT', '0x' || lower(hex(tx_hash)), to_address, value FROM tx
UNION ALL SELECT to_address, block_time, 'RECEIVED', '0x' || lower(hex(tx_hash)), from_address, value FROM tx WHERE to_address <> from_address
