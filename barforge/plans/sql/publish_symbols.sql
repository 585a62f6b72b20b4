SELECT p.* FROM published_bars p ANTI JOIN ${symbol_coverage} c
    ON c.symbol = p.symbol AND status = 'covered' AND trade_date BETWEEN first_date AND last_date
UNION ALL
SELECT * FROM ${stamp_load_time} SEMI JOIN instruments USING (symbol)
