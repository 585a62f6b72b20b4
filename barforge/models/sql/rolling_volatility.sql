SELECT symbol, trade_date, volatility FROM ${framed_bars}
