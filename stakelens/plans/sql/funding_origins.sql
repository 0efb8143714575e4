WITH RECURSIVE given AS (
  SELECT DISTINCT tx_hash, block_time, from_address, to_address FROM eth_transactions
  WHERE success AND value > 0 AND to_address <> from_address
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY to_address ORDER BY block_time, tx_hash) AS n FROM given
), first AS (
  SELECT to_address AS address, from_address AS funder, block_time AS funded_at FROM ranked WHERE n = 1
), subjects AS (
  SELECT withdrawal_address AS subject FROM deposits UNION SELECT address FROM withdrawals
), ways AS (
  SELECT subject, subject AS reached, NULL::TIMESTAMPTZ AS since, 0::BIGINT AS hops FROM subjects
  UNION ALL
  SELECT w.subject, f.funder, f.funded_at, w.hops + 1
  FROM ways w JOIN first f ON f.address = w.reached AND (w.since IS NULL OR f.funded_at < w.since)
)
SELECT s.subject, f.funder AS first_funder, f.funded_at, arg_max(w.reached, w.hops) AS origin, max(w.hops) AS hops
FROM subjects s JOIN ways w USING (subject) LEFT JOIN first f ON f.address = s.subject
GROUP BY s.subject, f.funder, f.funded_at
