WITH slices AS (SELECT unnest(['stored', 'delivered']) AS slice),
audited AS (
    SELECT 'stored' AS slice, * FROM raw_bars
    UNION ALL BY NAME
    SELECT DISTINCT 'delivered' AS slice, *, '{}' AS raw_payload FROM ${cleaned_log}
)
SELECT * RENAME (slice AS run_name) FROM ${slice_verdicts} WHERE rule_name <> 'symbol_in_set'
