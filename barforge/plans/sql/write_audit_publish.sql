WITH applied AS MATERIALIZED ${passed_windows}
SELECT p.* FROM published_bars p
ANTI JOIN applied w ON w.symbol = p.symbol AND trade_date BETWEEN start_date AND end_date
UNION ALL
SELECT * EXCLUDE (delivery_id, run_id, fetched_at, raw_payload) FROM ${surviving_rows}
