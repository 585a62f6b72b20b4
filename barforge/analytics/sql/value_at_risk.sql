WITH tails AS (
    SELECT *, list_sort(list(day_return) OVER (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))[:5] AS worst
    FROM ${returns}
)
SELECT symbol, trade_date, day_return, -worst[5] AS value_at_risk, -list_avg(worst) AS expected_shortfall,
       day_return < worst[5] - 1e-9 AS breach
FROM tails WHERE n > 100
