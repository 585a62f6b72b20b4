SELECT symbol, trade_date, sma_20 FROM ${framed_bars}
