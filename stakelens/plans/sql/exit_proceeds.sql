WITH exits AS (
  SELECT DISTINCT withdrawal_index, address, block_time, amount FROM withdrawals WHERE amount >= 30000000000
), marked AS (
  SELECT *, CASE WHEN block_time <= lag(block_time) OVER w + INTERVAL 720 HOUR THEN 0 ELSE 1 END AS starts
  FROM exits WINDOW w AS (PARTITION BY address ORDER BY block_time, withdrawal_index)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY address ORDER BY block_time, withdrawal_index) AS episode FROM marked
), episodes AS (
  SELECT address, min(block_time) AS first_exit, max(block_time) AS last_exit, count(*) AS exits, sum(amount)::BIGINT AS exit_gwei
  FROM numbered GROUP BY address, episode
), sent AS (
  SELECT DISTINCT tx_hash, block_time, from_address, value FROM eth_transactions
  WHERE success AND (to_address IS NULL
    OR to_address <> from_address AND to_address <> unhex('00000000219ab540356cbb839cbe05303d7705fa'))
), staked AS (
  SELECT DISTINCT deposit_index, block_time, withdrawal_address, amount_staked FROM deposits
)
SELECT e.*,
  coalesce((SELECT sum(amount_staked) FROM staked d WHERE d.withdrawal_address = e.address
    AND d.block_time BETWEEN e.first_exit AND e.last_exit + INTERVAL 720 HOUR), 0) AS restaked_eth,
  coalesce((SELECT sum(value) FROM sent t WHERE t.from_address = e.address
    AND t.block_time BETWEEN e.first_exit AND e.last_exit + INTERVAL 720 HOUR), 0) AS sent_wei
FROM episodes e
