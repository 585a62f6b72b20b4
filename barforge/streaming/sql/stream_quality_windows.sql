WITH negative AS (SELECT delivery_id FROM vendor_bars WHERE isfinite(volume) AND volume <= -1)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start, count(*) AS deliveries,
       count(*) - count(trade_date) AS undated, count(*) - count(symbol) AS null_symbols,
       count(*) - count(close_price) AS null_closes, count(*) FILTER (close_price < 0.01) AS low_closes,
       count(*) FILTER (delivery_id IN (SELECT delivery_id FROM negative)) AS negative_volumes,
       null_symbols + null_closes + low_closes = 0
           AND NOT bool_or(delivery_id IN (SELECT delivery_id FROM negative)) AS passed
FROM (SELECT DISTINCT * FROM ${cleaned_log}) GROUP BY 1
