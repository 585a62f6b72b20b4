SELECT * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM raw_bars UNION ALL SELECT *, false FROM ${newest_deliveries})
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, is_stored DESC) = 1
