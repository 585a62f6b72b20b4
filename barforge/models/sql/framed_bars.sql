-- Every published bar with the figures of its frame, full or not.
WITH finite AS (
    SELECT *, if(isfinite(open_price), open_price, NULL) AS o, if(isfinite(close_price), close_price, NULL) AS c,
           if(isfinite(high_price) AND isfinite(low_price), high_price - low_price, NULL) AS daily_range
    FROM published_bars
), framed AS (
    SELECT *, avg(c) OVER w AS sma_20, count(*) OVER w AS window_size,
           if(min(c) OVER w = max(c) OVER w, 0, stddev_pop(c) OVER w) AS volatility
    FROM finite WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT *, sma_20 + 2 * volatility AS upper_band, sma_20 - 2 * volatility AS lower_band,
       if(volatility > 0, (c - lower_band) / (upper_band - lower_band), NULL) AS percent_b,
       if(o > 0, (c - o) / o * 100, NULL) AS daily_return_pct,
       CASE WHEN window_size < 20 THEN NULL WHEN percent_b > 1.000000001 THEN 'above'
            WHEN percent_b < -0.000000001 THEN 'below' END AS side
FROM framed
