WITH quotes AS ${live_quotes},
front AS (
    SELECT product, trade_date, symbol, close_price, coalesce(symbol <> lag(symbol) OVER w, false) AS rolled,
           lag(trade_date) OVER w AS date_before, lag(close_price) OVER w AS close_before
    FROM quotes WHERE nearness = 1 WINDOW w AS (PARTITION BY product ORDER BY trade_date)
)
SELECT f.product, f.trade_date, f.symbol, f.close_price, rolled,
       f.close_price * coalesce(product(if(rolled, q.close_price / close_before, 1)) OVER (
           PARTITION BY f.product ORDER BY f.trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
           AS adjusted_close
FROM front f LEFT JOIN quotes q ON q.symbol = f.symbol AND q.trade_date = date_before
