SELECT d.symbol, d.trade_date, close_price, p.trade_date AS price_date,
       coalesce(p.trade_date < d.trade_date, false) AS is_filled
FROM ${series_weekdays} d ASOF LEFT JOIN ${priced_bars} p ON p.symbol = d.symbol AND p.trade_date <= d.trade_date
