SELECT symbol, trade_date, n - 1 AS n, close_price / close_before - 1 AS day_return,
       least(0.2, greatest(-0.2, ln(close_price / close_before))) AS clipped
FROM ${priced_bars} WHERE close_before IS NOT NULL
