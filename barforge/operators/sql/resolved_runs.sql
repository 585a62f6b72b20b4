-- Every run with its window, distinct symbols and status.
WITH overrides AS (
    SELECT run_id, bool_or(typed IS NOT NULL AND parsed IS NULL) AS bad,
           max(parsed) FILTER (field_name = 'start_override') AS typed_start,
           max(parsed) FILTER (field_name = 'end_override') AS typed_end
    FROM ${parse_iso_dates} GROUP BY run_id
), dated AS (
    SELECT run_id, desk, triggered_at, bad, list_distinct(coalesce(symbols, [])) AS symbols,
           timezone('UTC', triggered_at)::DATE AS run_date,
           CASE WHEN NOT bad THEN coalesce(typed_start, typed_end, timezone('UTC', interval_start)::DATE,
                                           run_date - 1) END AS start_date,
           CASE WHEN NOT bad THEN coalesce(typed_end, typed_start, timezone('UTC', interval_end)::DATE - 1,
                                           run_date - 1) END AS end_date
    FROM load_runs JOIN overrides USING (run_id)
)
SELECT * EXCLUDE (bad),
       CASE WHEN bad THEN 'bad_date' WHEN end_date < start_date THEN 'reversed'
            WHEN len(symbols) = 0 THEN 'no_symbols' ELSE 'ok' END AS status
FROM dated
