WITH transfers AS (
  SELECT DISTINCT tx_hash, from_address, to_address, value FROM eth_transactions WHERE success AND value > 0
), dealt AS (
  SELECT w.address, CASE WHEN t.from_address = w.address THEN t.to_address ELSE t.from_address END AS other, t.value
  FROM watchlist w JOIN transfers t ON w.address = t.from_address OR w.address = t.to_address
), totals AS (
  SELECT address, other, sum(value) AS wei FROM dealt WHERE other IS NOT NULL AND other <> address GROUP BY ALL
)
SELECT a.address AS address_a, b.address AS address_b, count(*) AS shared_counterparties, sum(a.wei + b.wei) AS shared_wei
FROM totals a JOIN totals b ON a.other = b.other AND a.address < b.address
GROUP BY ALL
