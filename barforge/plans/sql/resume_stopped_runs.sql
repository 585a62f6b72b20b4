WITH early_runs AS (SELECT * FROM load_runs WHERE triggered_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'),
phases AS (
    (WITH load_runs AS (SELECT * FROM early_runs) SELECT 'stopped' AS phase, * FROM ${write_audit_publish})
    UNION ALL
    SELECT 'resumed', * FROM ${write_audit_publish}
)
SELECT phase, symbol, count(*) AS published_rows, max(trade_date) AS last_trade_date,
       max(published_at) AS last_published_at,
       coalesce(sum(close_price) FILTER (isfinite(close_price)), 0) AS close_sum
FROM phases GROUP BY ALL
