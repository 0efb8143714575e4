-- Valid rows of withdrawals, one per withdrawal_index, values unchanged.
SELECT DISTINCT * FROM withdrawals
WHERE withdrawal_index IS NOT NULL AND block_time IS NOT NULL AND address IS NOT NULL AND validator_index IS NOT NULL
           AND amount IS NOT NULL AND octet_length(address) = 20 AND amount >= 0
