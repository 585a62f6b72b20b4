SELECT run_id, triggered_at, start_date, end_date, count(trade_date) AS raw_rows
FROM ${run_windows} w LEFT JOIN raw_bars r ON r.symbol = w.symbol AND trade_date BETWEEN start_date AND end_date
GROUP BY ALL
