-- Herfindahl index of labelled stake by staking service: per month's deposits and cumulative.
WITH d AS (SELECT DISTINCT * FROM deposits WHERE entity IS NOT NULL),
k AS (SELECT lower(trim(entity)) AS service, date_trunc('month', block_time) AS month, amount_staked FROM d),
flow AS (SELECT month, service, sum(amount_staked) AS dep FROM k GROUP BY 1, 2),
months AS (
    SELECT month, count(*) AS services, sum(dep) AS flow, sum(dep * dep) AS flow_sq FROM flow GROUP BY 1
),
stock AS (
    SELECT m.month, f.service, sum(f.dep) AS cum
    FROM months m JOIN flow f ON f.month <= m.month GROUP BY 1, 2
),
s AS (SELECT month, sum(cum) AS total, sum(cum * cum) AS total_sq FROM stock GROUP BY 1),
a AS (
    SELECT m.month, m.services, m.flow, m.flow_sq / NULLIF(m.flow * m.flow, 0) AS month_hhi,
           s.total, s.total_sq / NULLIF(s.total * s.total, 0) AS hhi
    FROM months m JOIN s USING (month)
)
SELECT CAST(month AS TIMESTAMP) AS month, services,
       round(flow * 100.0) / 100.0 AS staked_eth,
       round(month_hhi * 1000000.0) / 1000000.0 AS month_hhi,
       round(total * 100.0) / 100.0 AS cumulative_eth,
       round(hhi * 1000000.0) / 1000000.0 AS cumulative_hhi,
       round(1.0 / NULLIF(hhi, 0) * 10000.0) / 10000.0 AS effective_services
FROM a
