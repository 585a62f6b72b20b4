WITH failures AS (
    SELECT * REPLACE (coalesce(dag_name, 'unknown_dag') AS dag_name, coalesce(run_name, 'unknown_run') AS run_name,
                      coalesce(task_name, 'unknown_task') AS task_name)
    FROM task_events WHERE event_type = 'failure' AND attempt >= 2
)
SELECT dag_name, run_name, task_name, logical_date, event_time AS failed_at, error_text,
       count(DISTINCT task_name) OVER (PARTITION BY dag_name, run_name) AS failed_tasks,
       concat_ws(chr(10), printf('Task %s of %s failed in run %s.', task_name, dag_name, run_name),
                 strftime(timezone('UTC', logical_date), 'Scheduled for %Y-%m-%d %H:%M:%S UTC'), error_text) AS message
FROM failures QUALIFY row_number() OVER (PARTITION BY dag_name, run_name ORDER BY event_time, event_id) = 1
