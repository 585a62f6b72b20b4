SELECT dag_name, run_name, task_name, attempt, min(event_time) FILTER (event_type = 'start') AS started_at,
       min(event_time) FILTER (event_type <> 'start') AS ended_at,
       coalesce(first(event_type ORDER BY event_time, event_type) FILTER (event_type <> 'start'), 'unfinished')
           AS outcome,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM task_events
WHERE event_type IN ('start', 'success', 'failure') AND dag_name || run_name || task_name || attempt IS NOT NULL
GROUP BY 1, 2, 3, 4
