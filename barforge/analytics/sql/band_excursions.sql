SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, side, count(*) AS bars,
       if(side = 'above', max(percent_b), min(percent_b)) AS extreme_percent_b,
       max(trade_date) = max(final_date) AS ongoing
FROM (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS final_date,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
           - row_number() OVER (PARTITION BY symbol, side ORDER BY trade_date) AS stretch
    FROM ${framed_bars}
)
WHERE side IS NOT NULL GROUP BY symbol, side, stretch
