WITH latest AS (
    SELECT * FROM ${keyed_deliveries} WHERE isfinite(close_price) AND close_price >= 0.01
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT symbol, trade_date, close_price, volume, delivery_id, lag(trade_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close, (close_price / previous_close - 1) * 100 AS change_pct
FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY lead(trade_date) OVER w IS NULL
