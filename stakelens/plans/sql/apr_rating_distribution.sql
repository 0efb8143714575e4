-- Subjects per APR rating with stake, rewards and the lower median APR.
WITH d AS (SELECT DISTINCT * FROM deposits), w AS (SELECT DISTINCT * FROM withdrawals),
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
rated AS (SELECT *, CASE WHEN apr > 5 THEN 'Excellent (Above 5% APR)' WHEN apr > 3 THEN 'Good (3-5% APR)' ELSE 'Below Average (Under 3%)' END AS rating FROM m)
SELECT rating, count(*) AS subjects, round((sum(staked)) * 100.0) / 100.0 AS staked_eth, round((sum(rewards)) * 10000.0) / 10000.0 AS rewards_eth,
       round((percentile_disc(0.5) WITHIN GROUP (ORDER BY apr) FILTER (WHERE apr IS NOT NULL)) * 100.0) / 100.0 AS median_apr_pct
FROM rated GROUP BY rating
