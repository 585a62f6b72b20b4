SELECT delivery_id, d.symbol, d.trade_date, d.close_price,
       CASE WHEN d.close_price - upper_band > 1e-9 * d.close_price THEN 'above'
            WHEN lower_band - d.close_price > 1e-9 * d.close_price THEN 'below' END AS side,
       m.trade_date AS band_date, upper_band, lower_band
FROM ${keyed_deliveries} d ASOF JOIN ${volatility_metrics} m ON m.symbol = d.symbol AND m.trade_date < d.trade_date
WHERE isfinite(d.close_price) AND d.close_price >= 0.01 AND d.trade_date - m.trade_date <= 7 AND volatility > 0
  AND side IS NOT NULL
