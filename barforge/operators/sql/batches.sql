-- Every run window with the fate of its batch.
SELECT w.*, count(trade_date) > count(DISTINCT trade_date) AS refused,
       CASE WHEN count(trade_date) > count(DISTINCT trade_date) THEN 0 ELSE count(trade_date) END AS loaded_rows
FROM ${run_windows} w LEFT JOIN ${batch_rows} USING (run_id, symbol)
GROUP BY ALL
