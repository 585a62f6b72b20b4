SELECT * FROM ${volatility_metrics}
