WITH bars AS (
    SELECT symbol, trade_date, source, nullif(open_price, 'NaN') AS o, nullif(high_price, 'NaN') AS h,
           nullif(low_price, 'NaN') AS l, nullif(close_price, 'NaN') AS c
    FROM published_bars
)
SELECT symbol, trade_date, 'high_below_low' AS violation, source FROM bars WHERE h < l
UNION ALL SELECT symbol, trade_date, 'open_outside', source FROM bars WHERE o > h OR o < l
UNION ALL SELECT symbol, trade_date, 'close_outside', source FROM bars WHERE c > h OR c < l
UNION ALL SELECT symbol, trade_date, 'not_positive', source FROM bars WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
UNION ALL SELECT symbol, trade_date, 'weekend', source FROM bars WHERE isodow(trade_date) > 5
