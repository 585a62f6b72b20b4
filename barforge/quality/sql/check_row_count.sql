WITH slices AS (SELECT symbol AS slice FROM instruments), audited AS (SELECT symbol AS slice, * FROM raw_bars)
SELECT * RENAME (slice AS symbol) FROM ${slice_verdicts} WHERE rule_name = 'row_count'
