WITH slices AS (SELECT run_id AS slice, start_date, end_date FROM ${resolved_runs} WHERE status = 'ok'),
audited AS (
    SELECT run_id AS slice, raw_bars.* FROM raw_bars JOIN ${run_windows} USING (symbol)
    WHERE trade_date BETWEEN start_date AND end_date
)
SELECT slice AS run_id, rule_name, start_date || '_' || end_date || '_raw_validation' AS run_name,
       row_count, unexpected_count, success
FROM ${slice_verdicts} JOIN slices USING (slice)
