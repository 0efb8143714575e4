-- Monthly deposits per subject; previous month and year are 1 and 12 rows back.
WITH d AS (SELECT DISTINCT * FROM deposits),
m AS (
    SELECT withdrawal_address AS subject, date_trunc('month', block_time) AS month,
           count(*) AS deposits, sum(amount_staked) AS staked, count(DISTINCT tx_from) AS depositors,
           count(DISTINCT entity) AS entities, avg(amount_staked) AS avg_dep
    FROM d GROUP BY 1, 2
),
l AS (
    SELECT *,
           lag(staked, 1) OVER (PARTITION BY subject ORDER BY month) AS prev,
           lag(staked, 12) OVER (PARTITION BY subject ORDER BY month) AS prev_year,
           sum(staked) OVER (PARTITION BY subject ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM m
)
SELECT subject, month, deposits, round((staked) * 100.0) / 100.0 AS staked_eth, depositors, entities,
       round((avg_dep) * 100.0) / 100.0 AS avg_deposit_eth, round((cum) * 100.0) / 100.0 AS cumulative_eth,
       prev AS prev_month_eth, round((staked - prev) * 100.0) / 100.0 AS mom_change_eth,
       round(((staked - prev) / NULLIF(prev, 0) * 100) * 100.0) / 100.0 AS mom_growth_pct,
       prev_year AS prev_year_eth,
       round(((staked - prev_year) / NULLIF(prev_year, 0) * 100) * 100.0) / 100.0 AS yoy_growth_pct,
       CASE WHEN staked IS NULL OR prev IS NULL THEN '🆕 First Month'
            WHEN staked > prev THEN '📈 Increasing'
            WHEN staked < prev THEN '📉 Decreasing'
            ELSE '➡️ Stable' END AS trend
FROM l
