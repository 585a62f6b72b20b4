WITH moves AS (
    SELECT *, ln(close_price / close_before) AS log_return,
           CASE WHEN n > 1 AND isfinite(high_price) AND isfinite(low_price)
                THEN greatest(high_price - low_price, abs(high_price - close_before), abs(low_price - close_before))
           END AS true_range
    FROM ${priced_bars}
)
SELECT symbol, trade_date, log_return,
       if(n > 20, stddev_samp(log_return) OVER (w ROWS 19 PRECEDING) * sqrt(252), NULL) AS annual_volatility,
       true_range, if(n > 14, avg(true_range) OVER (w ROWS 13 PRECEDING), NULL) AS atr_14
FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
