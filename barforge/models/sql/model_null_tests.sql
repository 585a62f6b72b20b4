WITH nulls AS (
    SELECT 'staging' AS model,
           count(*) - count(COLUMNS(['symbol', 'trade_date', 'close_price', 'data_source', 'published_at']))
    FROM ${stage_bars}
    UNION ALL BY NAME
    SELECT 'metrics' AS model, count(*) - count(COLUMNS(* EXCLUDE (window_size, percent_b)))
    FROM ${volatility_metrics}
    UNION ALL BY NAME
    SELECT 'snapshot' AS model, count(*) - count(COLUMNS(['symbol', 'trade_date', 'close_price']))
    FROM ${daily_snapshot}
)
SELECT model, 'not_null' AS test_name, target, failures, failures = 0 AS success
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME target VALUE failures)
