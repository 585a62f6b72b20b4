SELECT symbol, trade_date, bandwidth, min(bandwidth) OVER w AS prior_min
FROM (SELECT *, 4 * volatility / sma_20 AS bandwidth FROM ${volatility_metrics} WHERE sma_20 > 0)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 120 AND bandwidth < 0.999999 * prior_min
