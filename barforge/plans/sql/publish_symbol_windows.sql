WITH windows AS ${run_windows}
SELECT p.* FROM published_bars p
ANTI JOIN windows w ON w.symbol = p.symbol AND trade_date BETWEEN start_date AND end_date
UNION ALL
SELECT raw_bars.* EXCLUDE (raw_payload, ingested_at), max(triggered_at)
FROM raw_bars JOIN windows USING (symbol) WHERE trade_date BETWEEN start_date AND end_date GROUP BY ALL
