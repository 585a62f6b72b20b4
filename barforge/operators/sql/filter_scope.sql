SELECT r.* FROM raw_bars r
SEMI JOIN ${run_windows} w ON w.symbol = r.symbol AND trade_date BETWEEN start_date AND end_date
