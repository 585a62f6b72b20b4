SELECT * FROM ${volatility_metrics} WHERE volatility < 0
