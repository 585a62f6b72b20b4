WITH loads AS (
    SELECT run_id, bool_or(refused) AS refused, sum(loaded_rows)::BIGINT AS loaded FROM ${batches} GROUP BY run_id
), defects AS (
    SELECT run_id, concat_ws(',', if(bool_or(close_price IS NULL), 'close_not_null', NULL),
                                  if(min(close_price) < 0.01, 'close_min', NULL),
                                  if(min(volume) < 0, 'volume_min', NULL)) AS failed
    FROM ${batch_rows} GROUP BY run_id
)
SELECT run_id,
       CASE WHEN refused IS NULL THEN 'invalid' WHEN refused THEN 'load_failed'
            WHEN failed = '' THEN 'published' ELSE 'audit_failed' END AS status,
       if(status = 'audit_failed', coalesce(failed, 'row_count'), NULL) AS failed_rules,
       coalesce(loaded, 0) AS loaded_rows, if(status = 'published', loaded, 0) AS published_rows
FROM load_runs LEFT JOIN loads USING (run_id) LEFT JOIN defects USING (run_id)
