SELECT symbol, trade_date, upper_band, lower_band FROM ${volatility_metrics}
