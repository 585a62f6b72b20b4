SELECT symbol, trade_date, window_size FROM ${framed_bars}
