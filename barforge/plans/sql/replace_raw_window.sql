WITH newest AS ${newest_deliveries},
spans AS (SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date FROM newest GROUP BY symbol)
SELECT r.* FROM raw_bars r ANTI JOIN spans s ON s.symbol = r.symbol AND trade_date BETWEEN start_date AND end_date
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2025-04-02 00:00:00+00' AS ingested_at) FROM newest
