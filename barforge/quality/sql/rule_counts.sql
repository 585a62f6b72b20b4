-- The offenders of each rule that can be evaluated, per `run_id` of the raw rows in `audited`.
WITH cells AS (
    SELECT run_id, unnest([
        {target: 'symbol', fits: 'in_set', text: symbol, number: NULL::DOUBLE},
        ('source', 'in_set', source, NULL), ('raw_payload', 'in_set', raw_payload, NULL),
        ('trade_date', '', trade_date::VARCHAR, NULL), ('ingested_at', '', ingested_at::VARCHAR, NULL),
        ('open_price', 'between', NULL, nullif(open_price, 'NaN')),
        ('high_price', 'between', NULL, nullif(high_price, 'NaN')),
        ('low_price', 'between', NULL, nullif(low_price, 'NaN')),
        ('close_price', 'between', NULL, nullif(close_price, 'NaN')),
        ('volume', 'between', NULL, volume::DOUBLE)
    ], recursive := true)
    FROM audited
)
SELECT run_id, rule_id, count(*) FILTER (CASE kind
    WHEN 'not_null' THEN text IS NULL AND number IS NULL
    WHEN 'between' THEN number < nullif(min_value, 'NaN') OR number > nullif(max_value, 'NaN')
    ELSE text IS NOT NULL AND NOT coalesce(list_contains(allowed, text), false) END) AS unexpected_count
FROM audit_rules JOIN cells ON target = target_column WHERE kind = 'not_null' OR (kind = fits AND fits <> '')
GROUP BY run_id, rule_id
