SELECT count(*) AS row_count, min(trade_date) AS first_date, max(trade_date) AS last_date FROM raw_bars
