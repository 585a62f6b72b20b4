WITH sizes AS (
    SELECT 'raw_bars' AS table_name, count(*) AS row_count FROM raw_bars
    UNION ALL SELECT 'published_bars', count(*) FROM published_bars
    UNION ALL SELECT 'vendor_bars', count(*) FROM vendor_bars
)
SELECT table_name, 'column_set' AS rule_name, row_count, NULL::BIGINT AS unexpected_count,
       list_sort(list(column_name)) = ['close_price', 'high_price', 'ingested_at', 'low_price', 'open_price',
                                       'raw_payload', 'source', 'symbol', 'trade_date', 'volume'] AS success
FROM sizes JOIN information_schema.columns USING (table_name) GROUP BY table_name, row_count
