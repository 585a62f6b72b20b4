-- The deliveries that belong to a batch.
SELECT d.*, w.triggered_at
FROM ${normalize_vendor_bars} d JOIN ${run_windows} w USING (run_id, symbol)
WHERE trade_date BETWEEN start_date AND end_date
