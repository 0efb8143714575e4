-- Rewards per staking service and month, attributed by what each service had deposited for an address.
WITH d AS (
    SELECT DISTINCT deposit_index, withdrawal_address AS address, coalesce(lower(trim(entity)), 'direct deposit') AS service,
           date_trunc('month', block_time) AS month, amount_staked
    FROM deposits WHERE withdrawal_address IS NOT NULL
),
w AS (SELECT DISTINCT * FROM withdrawals),
rewards AS (
    SELECT address, date_trunc('month', block_time) AS month, sum(amount) AS gwei
    FROM w WHERE amount < 1000000000 GROUP BY 1, 2
),
held AS (
    SELECT r.address, r.month, r.gwei, d.service, sum(d.amount_staked) AS eth
    FROM rewards r JOIN d ON d.address = r.address AND d.month <= r.month GROUP BY 1, 2, 3, 4
    HAVING sum(d.amount_staked) > 0
),
parts AS (SELECT service, month, gwei * eth / sum(eth) OVER (PARTITION BY address, month) AS part FROM held),
attributed AS (SELECT service, month, count(*) AS beneficiaries, sum(part) / 1e9 AS rewards FROM parts GROUP BY 1, 2),
a AS (
    SELECT x.*, (SELECT sum(amount_staked) FROM d WHERE d.service = x.service AND d.month <= x.month) AS deposited,
           date_diff('day', x.month, x.month + INTERVAL 1 MONTH) AS days
    FROM attributed x
),
b AS (SELECT *, rewards / NULLIF(deposited, 0) * 365.25 / days * 100 AS apr FROM a)
SELECT service, CAST(month AS TIMESTAMP) AS month, beneficiaries,
       round(rewards * 1000000.0) / 1000000.0 AS rewards_eth,
       round(deposited * 100.0) / 100.0 AS deposited_eth,
       round(apr * 100.0) / 100.0 AS apr_pct,
       CASE WHEN apr > 5 THEN 'Excellent (Above 5% APR)' WHEN apr > 3 THEN 'Good (3-5% APR)' ELSE 'Below Average (Under 3%)' END AS rating
FROM b
