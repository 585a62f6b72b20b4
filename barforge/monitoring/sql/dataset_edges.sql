SELECT DISTINCT parent, child
FROM task_events, unnest(inputs) AS i(parent), unnest(outputs) AS o(child)
WHERE event_type = 'success' AND parent <> child
