SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars, close_price,
       coalesce(sum(volume), 0)::BIGINT AS traded_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
              - row_number() OVER (PARTITION BY symbol, close_price ORDER BY trade_date) AS stretch
    FROM published_bars
)
WHERE isfinite(close_price) GROUP BY symbol, close_price, stretch HAVING bars >= 5
