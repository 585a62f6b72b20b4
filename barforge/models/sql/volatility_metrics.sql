SELECT symbol, trade_date, close_price, sma_20, volatility, window_size, upper_band, lower_band, percent_b
FROM ${framed_bars} WHERE window_size = 20
