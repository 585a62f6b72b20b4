-- The windows of the runs that pass their audit.
SELECT * FROM ${run_windows} WHERE run_id IN (SELECT run_id FROM ${run_outcomes} WHERE status = 'published')
