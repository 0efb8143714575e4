-- Daily rewards since 2026-04-02 (90 days before 2026-07-01) with 7- and 30-row averages.
WITH w AS (SELECT DISTINCT * FROM withdrawals),
daily AS (
    SELECT address AS subject, date_trunc('day', block_time) AS day, count(*) AS reward_events,
           count(DISTINCT validator_index) AS validators, CAST(sum(amount) AS DOUBLE) / 1e9 AS rewards
    FROM w
    WHERE amount < 1000000000 AND block_time >= TIMESTAMPTZ '2026-04-02 00:00:00+00'
    GROUP BY 1, 2
)
SELECT subject, day, reward_events, validators, round((rewards) * 1000000.0) / 1000000.0 AS rewards_eth,
       round((rewards / NULLIF(validators, 0)) * 1000000.0) / 1000000.0 AS per_validator_eth,
       round((avg(rewards) OVER (PARTITION BY subject ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) * 1000000.0) / 1000000.0 AS moving_avg_7,
       round((avg(rewards) OVER (PARTITION BY subject ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) * 1000000.0) / 1000000.0 AS moving_avg_30
FROM daily
