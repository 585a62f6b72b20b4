WITH aged AS (
    SELECT *, timezone('UTC', fetched_at)::DATE AS fetch_date, (fetch_date - trade_date)::INT AS age
    FROM ${keyed_deliveries}
)
SELECT fetch_date, count(*) AS deliveries, count(*) FILTER (age > 3) AS late_deliveries,
       count(DISTINCT (symbol, trade_date)) FILTER (fetch_date = first_fetch) AS new_bars,
       list_sort(list(age))[(count(*) + 1) // 2] AS median_age,
       list_sort(list(age))[(count(*) * 95 + 99) // 100] AS p95_age, max(age) AS max_age
FROM (SELECT *, min(fetch_date) OVER (PARTITION BY symbol, trade_date) AS first_fetch FROM aged)
GROUP BY fetch_date
