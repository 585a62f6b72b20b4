WITH cells AS (
    SELECT source, date_trunc('month', trade_date)::DATE AS month_start,
           unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume']) AS column_name,
           unnest([if(isfinite(x), x, NULL) FOR x IN [open_price, high_price, low_price, close_price, volume]]) AS v
    FROM raw_bars
)
SELECT source, month_start, column_name, count(*) AS row_count, count(*) - count(v) AS missing_count,
       count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
       median(v) AS median_value
FROM cells GROUP BY ALL
