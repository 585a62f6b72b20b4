WITH applied AS MATERIALIZED (SELECT * FROM ${batches} WHERE NOT refused)
SELECT r.* FROM raw_bars r
ANTI JOIN applied w ON w.symbol = r.symbol AND trade_date BETWEEN start_date AND end_date
UNION ALL
SELECT * EXCLUDE (delivery_id, run_id, fetched_at) FROM ${surviving_rows}
