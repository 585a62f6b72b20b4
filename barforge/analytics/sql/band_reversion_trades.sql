WITH signals AS (SELECT * FROM ${volatility_metrics} WHERE percent_b IS NOT NULL AND close_price > 0)
SELECT b.symbol, min(b.trade_date) AS entry_date, arg_min(b.close_price, b.trade_date) AS entry_price,
       s.trade_date AS exit_date, s.close_price AS exit_price, (exit_price / entry_price - 1) * 100 AS return_pct
FROM (SELECT * FROM signals WHERE percent_b < -0.000000001) b
ASOF LEFT JOIN (SELECT * FROM signals WHERE percent_b > 0.500000001) s
    ON s.symbol = b.symbol AND s.trade_date > b.trade_date
GROUP BY b.symbol, s.trade_date, s.close_price
