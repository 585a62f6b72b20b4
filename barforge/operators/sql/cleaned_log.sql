-- Every row of the delivery log, repeats included, with its trade date and cleaned measures.
SELECT delivery_id, run_id, symbol,
       coalesce(bar_date, CASE WHEN regexp_matches(bar_time, '^\d{4}-\d{2}-\d{2}') AND bar_time NOT LIKE '0000%'
                               THEN try_cast(bar_time[:10] AS DATE) END) AS trade_date,
       nullif(open_price, 'NaN') AS open_price, nullif(high_price, 'NaN') AS high_price,
       nullif(low_price, 'NaN') AS low_price, nullif(close_price, 'NaN') AS close_price,
       try_cast(trunc(volume) AS BIGINT) AS volume, fetched_at
FROM vendor_bars
