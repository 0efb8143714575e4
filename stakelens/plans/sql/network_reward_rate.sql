-- Network rewards per month with the validators that earned them and the implied yield on 32 ETH each.
WITH w AS (SELECT DISTINCT * FROM withdrawals WHERE amount < 1000000000),
m AS (
    SELECT date_trunc('month', block_time) AS month, count(*) AS reward_events,
           count(DISTINCT validator_index) AS earning_validators, CAST(sum(amount) AS DOUBLE) / 1e9 AS rewards
    FROM w GROUP BY 1
),
a AS (
    SELECT *, rewards / NULLIF(earning_validators * 32.0, 0) * 365.25
              / date_diff('day', month, month + INTERVAL 1 MONTH) * 100 AS apr
    FROM m
)
SELECT CAST(month AS TIMESTAMP) AS month, reward_events, earning_validators,
       round(rewards * 1000000.0) / 1000000.0 AS rewards_eth,
       round(rewards / earning_validators * 1000000.0) / 1000000.0 AS per_validator_eth,
       round(apr * 100.0) / 100.0 AS apr_pct
FROM a
