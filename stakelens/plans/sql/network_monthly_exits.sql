-- Validator exits per month: earliest withdrawal of at least 30 ETH, the largest on a tie.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
e AS (
    SELECT address AS subject, validator_index, block_time AS exit_time, amount AS exit_gwei,
           row_number() OVER (PARTITION BY address, validator_index ORDER BY block_time ASC, amount DESC) AS rn
    FROM w WHERE amount >= 30000000000
)
SELECT date_trunc('month', exit_time) AS month, count(*) AS exits, count(DISTINCT subject) AS subjects,
       sum(exit_gwei)::BIGINT AS exit_gwei, count(*) FILTER (WHERE exit_gwei >= 32500000000) AS full_exits
FROM e WHERE rn = 1 GROUP BY 1
