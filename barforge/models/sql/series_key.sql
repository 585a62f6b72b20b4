SELECT symbol, trade_date, series_key FROM ${stage_bars}
