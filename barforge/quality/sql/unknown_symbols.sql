WITH spellings AS (
    SELECT symbol, translate(regexp_replace(symbol, '^ +| +\z', '', 'g'),
                             'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (SELECT symbol FROM vendor_bars UNION SELECT symbol FROM instruments)
), suggestions AS (
    SELECT spelling, min(symbol) AS suggestion FROM instruments JOIN spellings USING (symbol) GROUP BY spelling
)
SELECT symbol, count(DISTINCT delivery_id) AS deliveries, count(DISTINCT run_id) AS runs,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, suggestion
FROM vendor_bars JOIN spellings USING (symbol) LEFT JOIN suggestions USING (spelling)
WHERE symbol NOT IN (SELECT symbol FROM instruments) GROUP BY ALL
