SELECT * FROM raw_bars
