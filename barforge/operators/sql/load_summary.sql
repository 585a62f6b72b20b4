SELECT run_id, symbol, commodity, start_date, end_date, loaded_rows, refused
FROM ${batches} LEFT JOIN instruments USING (symbol)
