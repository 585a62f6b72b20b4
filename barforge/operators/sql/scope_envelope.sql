SELECT coalesce(desk, 'unknown') AS desk, run_date, min(start_date) AS start_date, max(end_date) AS end_date,
       count(DISTINCT run_id) AS runs, list_sort(list(DISTINCT symbol)) AS symbols
FROM ${run_windows} GROUP BY 1, 2
