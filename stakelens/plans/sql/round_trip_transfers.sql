WITH t AS (
  SELECT DISTINCT tx_hash, block_time, from_address AS f, to_address AS t, value FROM eth_transactions
  WHERE success AND value > 0 AND to_address <> from_address
), back AS (
  SELECT x.tx_hash AS first_hash, r.* FROM t x JOIN t r ON r.f = x.t AND r.t = x.f
  WHERE r.block_time > x.block_time AND r.block_time <= x.block_time + INTERVAL 720 HOUR
  UNION ALL
  SELECT x.tx_hash, r.* FROM t x JOIN t m ON m.f = x.t AND m.t <> x.f JOIN t r ON r.f = m.t AND r.t = x.f
  WHERE m.block_time > x.block_time AND r.block_time > m.block_time AND r.block_time <= x.block_time + INTERVAL 720 HOUR
), earliest AS (
  SELECT *, row_number() OVER (PARTITION BY first_hash ORDER BY block_time, tx_hash) AS n FROM back
)
SELECT t.tx_hash, t.f AS sender, t.t AS recipient, t.block_time AS sent_at, t.value AS sent_wei,
  e.tx_hash AS return_hash, e.f AS returned_from, e.block_time AS returned_at, e.value AS returned_wei
FROM t JOIN earliest e ON e.first_hash = t.tx_hash AND e.n = 1
