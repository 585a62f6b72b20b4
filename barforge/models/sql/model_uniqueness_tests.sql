WITH keys AS (
    SELECT 'staging' AS model, series_key FROM ${stage_bars}
    UNION ALL SELECT 'metrics', symbol || '-' || trade_date FROM ${volatility_metrics}
    UNION ALL SELECT 'snapshot', symbol || '-' || trade_date FROM ${daily_snapshot}
), repeated AS (SELECT model, series_key FROM keys GROUP BY ALL HAVING count(*) > 1)
SELECT model, 'unique' AS test_name, 'series_key' AS target, count(series_key) AS failures, failures = 0 AS success
FROM (SELECT unnest(['staging', 'metrics', 'snapshot']) AS model) LEFT JOIN repeated USING (model)
GROUP BY model
