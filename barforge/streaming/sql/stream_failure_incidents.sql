WITH failed AS (
    SELECT DISTINCT event_id, coalesce(task_name, 'unknown_task') AS task_name, dag_name, event_time
    FROM task_events WHERE event_type = 'failure'
), paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS pause
    FROM failed WINDOW w AS (PARTITION BY task_name ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY task_name ORDER BY event_time) AS incident
    FROM paused
)
SELECT task_name, min(event_time) AS first_failure, max(event_time) AS last_failure, count(*) AS failures,
       count(DISTINCT dag_name) AS workflows
FROM numbered GROUP BY task_name, incident
