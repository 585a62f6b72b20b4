SELECT symbol, count(*) AS estimated_rows, (SELECT count(symbol) FROM vendor_bars) AS total_rows
FROM vendor_bars WHERE symbol IS NOT NULL GROUP BY symbol ORDER BY estimated_rows DESC, symbol LIMIT 20
