WITH audited AS MATERIALIZED (SELECT *, triggered_at AS ingested_at FROM ${batch_rows}),
suite AS (SELECT rule_id FROM audit_rules WHERE suite = 'intake'),
passed AS (
    SELECT run_id FROM ${rule_counts} SEMI JOIN suite USING (rule_id) WHERE unexpected_count = 0
    GROUP BY run_id HAVING count(*) = (SELECT count(*) FROM suite)
    EXCEPT SELECT run_id FROM ${batches} WHERE refused
), applied AS MATERIALIZED (SELECT * FROM ${run_windows} SEMI JOIN passed USING (run_id))
SELECT p.* FROM published_bars p
ANTI JOIN applied w ON w.symbol = p.symbol AND trade_date BETWEEN start_date AND end_date
UNION ALL
SELECT * EXCLUDE (delivery_id, run_id, fetched_at, raw_payload) FROM ${surviving_rows}
