-- All rules on the vendor's answer to each run.
WITH audited AS (SELECT run_id AS slice, * FROM ${normalize_vendor_bars}),
slices AS (SELECT DISTINCT slice FROM audited)
SELECT * RENAME (slice AS run_id) FROM ${slice_verdicts}
