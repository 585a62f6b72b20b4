WITH averages AS (
    SELECT *, avg(close_price) OVER (w ROWS 19 PRECEDING) AS sma_20,
           avg(close_price) OVER (w ROWS 49 PRECEDING) AS sma_50
    FROM ${priced_bars} WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, if(sma_20 > sma_50, 'up', 'down') AS trend, close_price, sma_20, sma_50
FROM averages WHERE n >= 50 AND abs(sma_20 - sma_50) > 1e-9 * sma_50
QUALIFY trend <> lag(trend) OVER (PARTITION BY symbol ORDER BY trade_date)
