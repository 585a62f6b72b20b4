SELECT symbol, trade_date, close_price, percent_b FROM ${volatility_metrics}
