-- All rules on each symbol of the raw table.
WITH audited AS (SELECT symbol AS slice, * FROM raw_bars), slices AS (SELECT DISTINCT slice FROM audited)
SELECT * RENAME (slice AS symbol) FROM ${slice_verdicts}
