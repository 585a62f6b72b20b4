-- All ten rules per slice. Needs `slices`, with a row per slice, and `audited`, the raw rows with their slice.
WITH marked AS (
    SELECT *, true AS present, nullif(close_price, 'NaN') AS c,
           count(*) OVER (PARTITION BY slice, symbol, trade_date) AS occurrences,
           symbol NOT IN (SELECT symbol FROM instruments) AND symbol IS NOT NULL AS unlisted
    FROM audited
), counted AS (
    SELECT s.slice, count(present) AS row_count, MAP {
        'column_set': NULL, 'row_count': NULL,
        'symbol_not_null': count(present) - count(symbol),
        'trade_date_not_null': count(present) - count(trade_date),
        'close_not_null': count(present) - count(c),
        'payload_not_null': count(present) - count(raw_payload),
        'close_min': count(*) FILTER (c < 0.01),
        'volume_min': count(*) FILTER (volume < 0),
        'key_unique': count(*) FILTER (occurrences > 1),
        'symbol_in_set': count(*) FILTER (unlisted)
    } AS offenders
    FROM slices s LEFT JOIN marked m ON s.slice IS NOT DISTINCT FROM m.slice GROUP BY s.slice
)
SELECT *, if(rule_name = 'row_count', row_count > 0, coalesce(unexpected_count, 0) = 0) AS success
FROM (
    SELECT slice, unnest(map_keys(offenders)) AS rule_name, row_count, unnest(map_values(offenders)) AS unexpected_count
    FROM counted
)
