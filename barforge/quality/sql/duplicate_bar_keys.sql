SELECT run_id, symbol, trade_date, count(*) AS deliveries,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS versions,
       min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id
FROM ${keyed_deliveries} WHERE run_id IS NOT NULL GROUP BY ALL HAVING deliveries > 1
