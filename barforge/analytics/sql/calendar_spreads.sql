WITH quotes AS ${live_quotes}
SELECT product, trade_date, near.symbol AS near_symbol, far.symbol AS far_symbol,
       far.close_price - near.close_price AS spread,
       spread / near.close_price * 100 * 365 / (far.expiry_date - near.expiry_date) AS annual_carry_pct,
       CASE sign(spread) WHEN 1 THEN 'contango' WHEN -1 THEN 'backwardation' ELSE 'flat' END AS curve
FROM quotes near JOIN quotes far USING (product, trade_date)
WHERE near.nearness = 1 AND far.expiry_date > near.expiry_date
QUALIFY row_number() OVER (PARTITION BY product, trade_date ORDER BY far.nearness) = 1
