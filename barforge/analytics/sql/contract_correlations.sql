WITH moves AS (SELECT * FROM ${returns} JOIN instruments USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, product, count(*) AS shared_days,
       if(count(DISTINCT a.day_return) > 1 AND count(DISTINCT b.day_return) > 1,
          corr(a.day_return, b.day_return), NULL) AS correlation
FROM moves a JOIN moves b USING (product, trade_date) WHERE a.symbol < b.symbol GROUP BY ALL HAVING shared_days >= 20
