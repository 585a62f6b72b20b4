-- Published bars with a finite close above zero, with their place and the close before.
SELECT *, row_number() OVER w AS n, lag(close_price) OVER w AS close_before
FROM published_bars WHERE isfinite(close_price) AND close_price > 0
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
