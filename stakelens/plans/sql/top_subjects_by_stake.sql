-- The 100 subjects with the most ETH deposited to them.
WITH d AS (SELECT DISTINCT * FROM deposits), w AS (SELECT DISTINCT * FROM withdrawals),
g AS (SELECT withdrawal_address AS subject, sum(amount_staked) AS staked, count(*) AS deposits FROM d GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY staked DESC, subject ASC) AS rank FROM g WHERE staked IS NOT NULL),
ws AS (SELECT address AS subject, count(DISTINCT validator_index) AS validators, sum(amount) AS wd FROM w GROUP BY 1)
SELECT k.subject, round((staked) * 10000.0) / 10000.0 AS staked_eth, deposits, round((CAST(wd AS DOUBLE) / 1e9) * 10000.0) / 10000.0 AS withdrawn_eth,
       coalesce(validators, 0) AS validators,
       round((staked / NULLIF((SELECT sum(amount_staked) FROM d), 0) * 100) * 10000.0) / 10000.0 AS share_pct, rank
FROM k LEFT JOIN ws ON ws.subject = k.subject
WHERE rank <= 100
