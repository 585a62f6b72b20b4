WITH missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS gap
    FROM ${series_weekdays} ANTI JOIN published_bars USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS missing_days,
       count(source) AS days_in_raw
FROM missing LEFT JOIN raw_bars USING (symbol, trade_date) GROUP BY symbol, gap
