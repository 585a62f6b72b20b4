SELECT delivery_id, run_id, symbol, trade_date, close_price, volume,
       CASE WHEN trade_date IS NULL THEN 'no_date' WHEN product IS NULL THEN 'unknown_symbol'
            WHEN close_price IS NULL THEN 'null_close' WHEN close_price < 0.01 THEN 'low_close'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN count(run_id) OVER (PARTITION BY run_id, symbol, trade_date) > 1 THEN 'duplicate_key' END AS reason
FROM (SELECT DISTINCT * FROM ${cleaned_log}) LEFT JOIN instruments USING (symbol)
QUALIFY reason IS NOT NULL
