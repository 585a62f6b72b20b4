SELECT * FROM ${model_null_tests}
UNION ALL SELECT * FROM ${model_uniqueness_tests}
UNION ALL SELECT 'metrics', 'non_negative', 'volatility', count(*), count(*) = 0 FROM ${negative_volatility_rows}
