WITH audited AS (SELECT *, 0 AS run_id FROM raw_bars)
SELECT rule_id, suite, (SELECT count(*) FROM raw_bars) AS row_count, unexpected_count,
       CASE WHEN unexpected_count = 0 THEN 'passed' WHEN unexpected_count > 0 THEN 'failed' ELSE 'error' END AS status
FROM audit_rules LEFT JOIN ${rule_counts} USING (rule_id)
