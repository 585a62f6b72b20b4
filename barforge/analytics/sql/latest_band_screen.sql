SELECT symbol, commodity, trade_date, close_price, daily_return_pct, sma_20, percent_b,
       CASE WHEN percent_b IS NULL THEN 'none' WHEN percent_b > 1.000000001 THEN 'above'
            WHEN percent_b < -0.000000001 THEN 'below' ELSE 'inside' END AS band_zone,
       (max(trade_date) OVER () - trade_date)::INT AS days_old
FROM ${daily_snapshot} LEFT JOIN instruments USING (symbol)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
