-- Staking overview of each watched address, including addresses without activity.
WITH d AS (SELECT DISTINCT * FROM deposits), w AS (SELECT DISTINCT * FROM withdrawals), t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
),
ds AS (
    SELECT withdrawal_address AS subject, count(*) AS deposits, sum(amount_staked) AS staked, avg(amount_staked) AS avg_dep,
           min(block_time) AS first_deposit, max(block_time) AS last_deposit
    FROM d GROUP BY 1
),
ws AS (
    SELECT address AS subject, count(DISTINCT validator_index) AS validators, count(*) AS withdrawals,
           CAST(sum(amount) AS DOUBLE) / 1e9 AS withdrawn, min(block_time) AS first_withdrawal, max(block_time) AS last_withdrawal
    FROM w GROUP BY 1
),
f AS (
    SELECT subject, count(*) AS transfers,
           sum(CASE WHEN to_address = subject THEN 1 ELSE 0 END)::BIGINT AS inbound,
           sum(CASE WHEN to_address = subject THEN value ELSE 0 END) AS received,
           sum(CASE WHEN from_address = subject THEN 1 ELSE 0 END)::BIGINT AS outbound,
           sum(CASE WHEN from_address = subject THEN value ELSE 0 END) AS sent,
           sum(CASE WHEN to_address = subject THEN value ELSE -value END) AS net,
           sum(CASE WHEN from_address = subject THEN CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) ELSE 0 END) AS gas,
           min(block_time) AS first_transfer, max(block_time) AS last_transfer
    FROM legs GROUP BY 1
),
s AS (SELECT address AS subject, label FROM watchlist)
SELECT s.subject AS address, s.label, coalesce(deposits, 0) AS deposits, round((staked) * 10000.0) / 10000.0 AS staked_eth, round((avg_dep) * 10000.0) / 10000.0 AS avg_deposit_eth,
       first_deposit, last_deposit, coalesce(validators, 0) AS validators, coalesce(withdrawals, 0) AS withdrawals,
       round((withdrawn) * 10000.0) / 10000.0 AS withdrawn_eth, first_withdrawal, last_withdrawal,
       round((withdrawn - staked) * 10000.0) / 10000.0 AS net_position_eth, round(((withdrawn - staked) / NULLIF(staked, 0) * 100) * 100.0) / 100.0 AS net_roi_pct,
       coalesce(transfers, 0) AS transfers, inbound, outbound,
       round((CAST(CAST(received AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS received_eth, round((CAST(CAST(sent AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS sent_eth,
       round((CAST(CAST(gas AS VARCHAR) AS DOUBLE) / 1e18) * 10000.0) / 10000.0 AS gas_eth
FROM s LEFT JOIN ds ON ds.subject = s.subject LEFT JOIN ws ON ws.subject = s.subject LEFT JOIN f ON f.subject = s.subject
