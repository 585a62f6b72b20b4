-- The batch rows of `applied`, a window table, that no later window of it covers.
SELECT b.* FROM ${batch_rows} b SEMI JOIN applied USING (run_id, symbol)
WHERE NOT EXISTS (
    SELECT 1 FROM applied w
    WHERE w.symbol = b.symbol AND b.trade_date BETWEEN w.start_date AND w.end_date
      AND (w.triggered_at, w.run_id) > (b.triggered_at, b.run_id)
)
