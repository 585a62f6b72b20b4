SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, daily_range, daily_return_pct,
       if(window_size = 20, sma_20, NULL) AS sma_20, if(window_size = 20, volatility, NULL) AS volatility,
       if(window_size = 20, upper_band, NULL) AS upper_band, if(window_size = 20, lower_band, NULL) AS lower_band,
       if(window_size = 20, percent_b, NULL) AS percent_b, source AS data_source, published_at
FROM ${framed_bars}
