-- Gaps of more than 14 days between consecutive withdrawals of a validator.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
o AS (
    SELECT address AS subject, validator_index, block_time,
           lag(block_time) OVER (PARTITION BY address, validator_index ORDER BY block_time) AS gap_start
    FROM w
)
SELECT subject, validator_index, gap_start, block_time AS gap_end, date_sub('day', gap_start, block_time) AS gap_days
FROM o
WHERE epoch_us(block_time) - epoch_us(gap_start) > 14 * 86400000000
