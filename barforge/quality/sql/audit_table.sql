WITH slices AS (SELECT 1 AS slice), audited AS (SELECT 1 AS slice, * FROM raw_bars)
SELECT * EXCLUDE (slice) FROM ${slice_verdicts} WHERE rule_name <> 'symbol_in_set'
