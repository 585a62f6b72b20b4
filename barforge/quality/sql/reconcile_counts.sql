SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
       count(ingested_at) AS raw_rows, count(published_at) AS published_rows,
       count(*) - published_rows AS raw_only, count(*) - raw_rows AS published_only,
       raw_rows = published_rows AS counts_match
FROM raw_bars FULL JOIN published_bars USING (symbol, trade_date) GROUP BY 1, 2
