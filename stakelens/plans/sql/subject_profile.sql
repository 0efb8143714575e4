-- One wide, unrounded row per staking subject.
WITH d AS (SELECT DISTINCT * FROM deposits), w AS (SELECT DISTINCT * FROM withdrawals), t AS (SELECT DISTINCT * FROM eth_transactions WHERE success AND value > 0),
legs AS (
    SELECT from_address AS subject, * FROM t
    UNION ALL
    SELECT to_address AS subject, * FROM t WHERE to_address IS NOT NULL AND to_address <> from_address
),
ds AS (SELECT withdrawal_address AS subject, sum(amount_staked) AS staked FROM d GROUP BY 1),
ws AS (
    SELECT address AS subject,
           count(*) FILTER (WHERE amount < 1000000000) AS reward_events,
           sum(amount) FILTER (WHERE amount < 1000000000) AS rewards_gwei,
           count(DISTINCT validator_index) FILTER (WHERE amount < 1000000000) AS earning_validators,
           min(block_time) FILTER (WHERE amount < 1000000000) AS first_reward,
           max(block_time) FILTER (WHERE amount < 1000000000) AS last_reward,
           sum(amount) AS withdrawn_gwei
    FROM w GROUP BY 1
),
j AS (
    SELECT coalesce(ds.subject, ws.subject) AS subject, ds.staked, ws.reward_events, ws.rewards_gwei,
           ws.earning_validators, ws.first_reward, ws.last_reward, ws.withdrawn_gwei
    FROM ds FULL OUTER JOIN ws ON ds.subject = ws.subject
),
m AS (
    SELECT subject, coalesce(reward_events, 0) AS reward_events,
           CAST(rewards_gwei AS DOUBLE) / 1e9 AS rewards,
           CAST(rewards_gwei AS DOUBLE) / NULLIF(reward_events * 1e9, 0) AS avg_reward,
           coalesce(earning_validators, 0) AS earning_validators, staked,
           CAST(withdrawn_gwei AS DOUBLE) / 1e9 AS withdrawn,
           first_reward, last_reward, date_sub('day', first_reward, last_reward) AS days_earning,
           (CAST(rewards_gwei AS DOUBLE) / 1e9) / NULLIF(staked, 0) * 365.25
               / greatest(date_sub('day', first_reward, TIMESTAMPTZ '2026-07-01 00:00:00+00'), 1) * 100 AS apr
    FROM j
),
r AS (
    SELECT address AS subject, validator_index,
           count(*) AS withdrawals,
           sum(amount)::BIGINT AS withdrawn_gwei,
           sum(CASE WHEN amount < 1000000000 THEN amount ELSE 0 END)::BIGINT AS rewards_gwei,
           max(amount) AS peak_gwei,
           min(block_time) AS first_activity,
           max(block_time) AS last_activity
    FROM w GROUP BY 1, 2
),
vs AS (
    SELECT subject, count(*) AS validators, sum(CASE WHEN peak_gwei >= 30000000000 THEN 1 ELSE 0 END)::BIGINT AS exited
    FROM r GROUP BY 1
),
f AS (SELECT subject, count(*) AS transfers, sum(CASE WHEN to_address = subject THEN value ELSE -value END) AS net FROM legs GROUP BY 1),
ent AS (
    SELECT withdrawal_address AS subject, coalesce(entity, 'Direct Deposit') AS main_entity,
           row_number() OVER (PARTITION BY withdrawal_address ORDER BY sum(amount_staked) DESC NULLS LAST, coalesce(entity, 'Direct Deposit') ASC) AS rn
    FROM d GROUP BY 1, 2
)
SELECT m.subject, m.staked AS staked_eth, m.withdrawn AS withdrawn_eth, m.rewards AS rewards_eth, m.apr AS apr_pct,
       CASE WHEN m.apr > 5 THEN 'Excellent (Above 5% APR)' WHEN m.apr > 3 THEN 'Good (3-5% APR)' ELSE 'Below Average (Under 3%)' END AS rating, coalesce(vs.validators, 0) AS validators, vs.exited,
       coalesce(f.transfers, 0) AS transfers, CAST(CAST(f.net AS VARCHAR) AS DOUBLE) / 1e18 AS net_flow_eth, ent.main_entity
FROM m LEFT JOIN vs ON vs.subject = m.subject LEFT JOIN f ON f.subject = m.subject
LEFT JOIN ent ON ent.subject = m.subject AND ent.rn = 1
