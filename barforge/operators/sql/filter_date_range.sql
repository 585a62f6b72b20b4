SELECT * FROM raw_bars WHERE trade_date BETWEEN '2024-08-15' AND '2024-11-10'
