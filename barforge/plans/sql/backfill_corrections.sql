WITH manual_runs AS (SELECT * FROM load_runs WHERE coalesce(start_override, end_override) IS NOT NULL),
backfilled AS (WITH load_runs AS (SELECT * FROM manual_runs) SELECT * FROM ${write_audit_publish}),
windows AS (WITH load_runs AS (SELECT * FROM manual_runs) SELECT * FROM ${passed_windows}),
changes AS (
    SELECT symbol, trade_date,
           CASE WHEN p.source IS NULL THEN 'inserted' WHEN b.source IS NULL THEN 'deleted' ELSE 'updated' END
               AS change_type,
           p.close_price AS old_close, b.close_price AS new_close
    FROM published_bars p FULL JOIN backfilled b USING (symbol, trade_date)
    WHERE change_type <> 'updated' OR (p.open_price, p.high_price, p.low_price, p.close_price, p.volume)
        IS DISTINCT FROM (b.open_price, b.high_price, b.low_price, b.close_price, b.volume)
)
SELECT changes.*, run_id FROM changes JOIN windows USING (symbol) WHERE trade_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY triggered_at DESC, run_id DESC) = 1
