WITH stored AS (
    SELECT symbol, count(*) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM raw_bars GROUP BY symbol
)
SELECT symbol, CASE WHEN n IS NULL THEN 'missing' WHEN product IS NULL THEN 'unlisted' ELSE 'covered' END AS status,
       coalesce(n, 0) AS raw_rows, first_date, last_date,
       if(n > 0, greatest(0, least(expiry_date, (SELECT max(trade_date) FROM raw_bars)) - last_date), NULL)::INT
           AS days_behind
FROM instruments FULL JOIN stored USING (symbol)
