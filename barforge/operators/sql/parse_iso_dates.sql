SELECT run_id, field_name, typed,
       CASE WHEN NOT regexp_matches(typed, '^\s*0000')
            THEN try_cast(regexp_extract(typed, '^\s*(\d{4}-\d{2}-\d{2})\s*\z', 1) AS DATE) END AS parsed
FROM (
    SELECT run_id, 'start_override' AS field_name, start_override AS typed FROM load_runs
    UNION ALL
    SELECT run_id, 'end_override', end_override FROM load_runs
)
