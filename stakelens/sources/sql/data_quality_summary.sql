-- Per input table: rows read, rejected by validation, repeated deliveries and rows kept.
WITH d AS (
    SELECT deposit_index AS k,
           deposit_index IS NOT NULL AND block_time IS NOT NULL AND withdrawal_address IS NOT NULL AND tx_from IS NOT NULL
           AND octet_length(withdrawal_address) = 20 AND octet_length(tx_from) = 20
           AND (amount_staked IS NULL OR (isfinite(amount_staked) AND amount_staked >= 0)) AS ok
    FROM deposits
),
w AS (
    SELECT withdrawal_index AS k,
           withdrawal_index IS NOT NULL AND block_time IS NOT NULL AND address IS NOT NULL AND validator_index IS NOT NULL
           AND amount IS NOT NULL AND octet_length(address) = 20 AND amount >= 0 AS ok
    FROM withdrawals
),
t AS (
    SELECT tx_hash AS k,
           tx_hash IS NOT NULL AND block_time IS NOT NULL AND from_address IS NOT NULL AND value IS NOT NULL
           AND gas_used IS NOT NULL AND gas_price IS NOT NULL AND success IS NOT NULL
           AND octet_length(tx_hash) = 32 AND octet_length(from_address) = 20
           AND (to_address IS NULL OR octet_length(to_address) = 20)
           AND value >= 0 AND gas_used >= 0 AND gas_price >= 0 AS ok
    FROM eth_transactions
),
s AS (
    SELECT 'deposits' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ok) AS rows_rejected,
           count(*) FILTER (WHERE ok) AS valid, count(DISTINCT k) FILTER (WHERE ok) AS rows_kept FROM d
    UNION ALL
    SELECT 'withdrawals', count(*), count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok),
           count(DISTINCT k) FILTER (WHERE ok) FROM w
    UNION ALL
    SELECT 'eth_transactions', count(*), count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok),
           count(DISTINCT k) FILTER (WHERE ok) FROM t
)
SELECT table_name, rows_read, rows_rejected, valid - rows_kept AS duplicates, rows_kept FROM s
