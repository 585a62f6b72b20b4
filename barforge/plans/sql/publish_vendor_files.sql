WITH bars AS MATERIALIZED ${ingest_vendor_files},
applied AS MATERIALIZED (
    SELECT file_id, symbol, received_at, min(trade_date) AS start_date, max(trade_date) AS end_date
    FROM bars JOIN vendor_files USING (file_id, symbol)
    GROUP BY ALL
    HAVING count(*) = count(DISTINCT trade_date)
       AND count(*) FILTER (close_price IS NULL OR close_price < 0.01 OR volume < 0) = 0
)
SELECT p.* FROM published_bars p
ANTI JOIN applied w ON w.symbol = p.symbol AND trade_date BETWEEN start_date AND end_date
UNION ALL
SELECT b.* EXCLUDE (file_id), 'vendor', f.received_at FROM bars b JOIN applied f USING (file_id)
WHERE NOT EXISTS (
    SELECT 1 FROM applied w
    WHERE w.symbol = b.symbol AND b.trade_date BETWEEN w.start_date AND w.end_date
      AND (w.received_at, w.file_id) > (f.received_at, f.file_id)
)
