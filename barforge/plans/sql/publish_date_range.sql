SELECT * FROM published_bars WHERE trade_date NOT BETWEEN '2024-08-15' AND '2024-11-10'
UNION ALL
SELECT * FROM ${stamp_load_time} WHERE trade_date BETWEEN '2024-08-15' AND '2024-11-10'
