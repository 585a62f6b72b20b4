SELECT * FROM published_bars ANTI JOIN ${table_extent} ON trade_date BETWEEN first_date AND last_date
UNION ALL
SELECT * FROM ${stamp_load_time}
