SELECT s.*, sma_20, volatility, upper_band, lower_band, percent_b
FROM ${stage_bars} s LEFT JOIN ${volatility_metrics} USING (symbol, trade_date)
