SELECT symbol, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
       first(open_price ORDER BY trade_date) FILTER (isfinite(open_price)) AS open_price,
       max(high_price) FILTER (isfinite(high_price)) AS high_price,
       min(low_price) FILTER (isfinite(low_price)) AS low_price,
       last(close_price ORDER BY trade_date) FILTER (isfinite(close_price)) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM published_bars) GROUP BY ALL
