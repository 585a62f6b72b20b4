WITH marked AS (
    SELECT *, [open_price, high_price, low_price, close_price] AS prices FROM ${keyed_deliveries}
), starts AS (
    SELECT *, prices IS DISTINCT FROM lag(prices) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w AS is_new
    FROM marked WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY fetched_at, delivery_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at, delivery_id) AS n
    FROM starts
)
SELECT symbol, trade_date, n::INT AS version_no, open_price, high_price, low_price, close_price, volume,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol, trade_date ORDER BY n) AS valid_to, count(*) AS deliveries
FROM numbered GROUP BY symbol, trade_date, n, open_price, high_price, low_price, close_price, volume
