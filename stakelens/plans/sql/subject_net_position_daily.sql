-- Daily deposits, withdrawals and cumulative net position per staking subject.
WITH d AS (SELECT DISTINCT * FROM deposits), w AS (SELECT DISTINCT * FROM withdrawals),
e AS (
    SELECT withdrawal_address AS subject, date_trunc('day', block_time) AS day, amount_staked AS dep, NULL::BIGINT AS wd FROM d
    UNION ALL
    SELECT address, date_trunc('day', block_time), NULL::DOUBLE, amount FROM w
),
daily AS (
    SELECT subject, day, coalesce(sum(dep), 0.0) AS deposited, CAST(coalesce(sum(wd), 0) AS DOUBLE) / 1e9 AS withdrawn
    FROM e GROUP BY 1, 2
),
c AS (
    SELECT *, sum(deposited) OVER (PARTITION BY subject ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cd,
              sum(withdrawn) OVER (PARTITION BY subject ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw
    FROM daily
)
SELECT subject, day, deposited AS deposited_eth, withdrawn AS withdrawn_eth, cd AS cumulative_deposited_eth,
       cw AS cumulative_withdrawn_eth, cw - cd AS net_position_eth
FROM c
