WITH bars AS (
    SELECT symbol, trade_date, if(isfinite(close_price), close_price, NULL) AS c,
           unnest([10, 20, 50, 200]) AS window_size, unnest([1.5, 2, 2.5, 2]) AS width
    FROM published_bars
), framed AS (
    SELECT *, avg(c) OVER w AS sma, if(min(c) OVER w = max(c) OVER w, 0, stddev_pop(c) OVER w) AS volatility
    FROM bars WINDOW w AS (PARTITION BY symbol, window_size ORDER BY trade_date ROWS window_size - 1 PRECEDING)
    QUALIFY count(*) OVER w = window_size
)
SELECT symbol, trade_date, window_size, sma, volatility,
       sma + width * volatility AS upper_band, sma - width * volatility AS lower_band,
       if(volatility > 0, (c - lower_band) / (upper_band - lower_band), NULL) AS percent_b
FROM framed
