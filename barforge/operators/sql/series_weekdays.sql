-- Every weekday between the first and last bar of each published series, numbered.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no
FROM (
    SELECT symbol, min(trade_date) + unnest(range(max(trade_date) - min(trade_date) + 1))::INT AS trade_date
    FROM published_bars GROUP BY symbol
)
WHERE isodow(trade_date) <= 5
