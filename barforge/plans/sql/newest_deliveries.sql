-- The newest delivery of each bar, as a raw row.
SELECT * EXCLUDE (delivery_id, run_id) RENAME (fetched_at AS ingested_at)
FROM ${normalize_vendor_bars} WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
