WITH moves AS ${returns}
SELECT s.symbol, date_trunc('quarter', trade_date)::DATE AS quarter_start, count(*) AS pairs,
       if(count(DISTINCT b.day_return) > 1, regr_slope(s.day_return, b.day_return), NULL) AS beta,
       if(count(DISTINCT b.day_return) > 1 AND count(DISTINCT s.day_return) > 1,
          corr(s.day_return, b.day_return), NULL) AS correlation
FROM moves s JOIN moves b USING (trade_date) WHERE b.symbol = 'ZENTAVO=C' GROUP BY ALL HAVING pairs >= 20
