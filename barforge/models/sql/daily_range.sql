SELECT symbol, trade_date, daily_range FROM ${framed_bars}
