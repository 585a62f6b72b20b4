WITH events AS (
    SELECT * FROM ${stream_task_attempts} JOIN task_events USING (dag_name, run_name, task_name, attempt)
    WHERE outcome = 'success' AND event_type = 'success'
), writes AS (
    SELECT DISTINCT dag_name, run_name, task_name, attempt, ended_at AS written_at, unnest(outputs) AS dataset
    FROM events
), reads AS (
    SELECT DISTINCT dag_name, run_name, task_name, attempt, started_at, unnest(inputs) AS input_dataset FROM events
), versions AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY written_at, dag_name, run_name, task_name, attempt)::INT
              AS version_no
    FROM writes WHERE dataset IS NOT NULL
)
SELECT v.*, input_dataset,
       max(i.version_no) FILTER (i.written_at < least(started_at, v.written_at)) AS input_version,
       count(*) FILTER (i.written_at >= least(started_at, v.written_at)) > 0 AS superseded
FROM versions v JOIN reads USING (dag_name, run_name, task_name, attempt)
LEFT JOIN versions i ON i.dataset = input_dataset
WHERE input_dataset IS NOT NULL
GROUP BY ALL
