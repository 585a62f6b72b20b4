SELECT trade_date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return_pct) DESC, symbol)::INT AS place,
       symbol, commodity, daily_return_pct
FROM ${daily_return_pct} LEFT JOIN instruments USING (symbol) WHERE daily_return_pct <> 0 QUALIFY place <= 5
