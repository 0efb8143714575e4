-- Valid rows of eth_transactions, one per tx_hash, values unchanged.
SELECT DISTINCT * FROM eth_transactions
WHERE tx_hash IS NOT NULL AND block_time IS NOT NULL AND from_address IS NOT NULL AND value IS NOT NULL
           AND gas_used IS NOT NULL AND gas_price IS NOT NULL AND success IS NOT NULL
           AND octet_length(tx_hash) = 32 AND octet_length(from_address) = 20
           AND (to_address IS NULL OR octet_length(to_address) = 20)
           AND value >= 0 AND gas_used >= 0 AND gas_price >= 0
