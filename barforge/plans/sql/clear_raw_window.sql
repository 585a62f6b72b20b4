SELECT * FROM raw_bars ANTI JOIN ${filter_scope} USING (symbol, trade_date)
