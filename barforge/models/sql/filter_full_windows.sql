SELECT symbol, trade_date, window_size FROM ${volatility_metrics}
