WITH slices AS (SELECT 1 AS slice), audited AS (SELECT 1 AS slice, * FROM ${filter_date_range})
SELECT * EXCLUDE (slice) FROM ${slice_verdicts}
