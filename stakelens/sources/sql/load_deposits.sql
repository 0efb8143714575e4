-- Valid rows of deposits, one per deposit_index, values unchanged.
SELECT DISTINCT * FROM deposits
WHERE deposit_index IS NOT NULL AND block_time IS NOT NULL AND withdrawal_address IS NOT NULL AND tx_from IS NOT NULL
           AND octet_length(withdrawal_address) = 20 AND octet_length(tx_from) = 20
           AND (amount_staked IS NULL OR (isfinite(amount_staked) AND amount_staked >= 0))
