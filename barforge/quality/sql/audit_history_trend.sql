SELECT date_trunc('week', timezone('UTC', triggered_at))::DATE AS week_start, rule_name, count(*) AS audits,
       count(*) FILTER (NOT success) AS failures, failures / audits AS failure_rate,
       coalesce(sum(unexpected_count), 0)::BIGINT AS unexpected_rows
FROM ${audit_run_scopes} JOIN load_runs USING (run_id) GROUP BY 1, 2
