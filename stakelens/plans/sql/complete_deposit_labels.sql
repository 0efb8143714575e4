WITH d AS (SELECT DISTINCT *, lower(trim(entity)) AS service FROM deposits)
SELECT deposit_index, block_time, withdrawal_address, tx_from, amount_staked, name AS entity,
  coalesce(entity_category, category) AS entity_category, entity_category IS NULL AND category IS NOT NULL AS category_filled
FROM d
LEFT JOIN (
  SELECT service, trim(entity) AS name FROM d WHERE service IS NOT NULL GROUP BY service, name
  QUALIFY row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, name) = 1
) USING (service)
LEFT JOIN (
  SELECT service, entity_category AS category FROM d WHERE service IS NOT NULL AND entity_category IS NOT NULL GROUP BY service, category
  QUALIFY row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, category) = 1
) USING (service)
