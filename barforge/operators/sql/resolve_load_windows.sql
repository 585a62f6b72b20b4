SELECT run_id, start_date, end_date, len(symbols) AS symbol_count, status FROM ${resolved_runs}
