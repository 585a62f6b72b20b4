SELECT symbol, trade_date, daily_return_pct FROM ${framed_bars}
