-- Positive closes of dated contracts up to expiry, numbered from each product's nearest.
SELECT product, trade_date, symbol, close_price, expiry_date,
       row_number() OVER (PARTITION BY product, trade_date ORDER BY expiry_date, symbol) AS nearness
FROM ${priced_bars} JOIN instruments USING (symbol) WHERE expiry_date >= trade_date
