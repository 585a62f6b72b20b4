WITH loaded AS ${write_audit_publish}
SELECT * FROM (WITH published_bars AS (SELECT * FROM loaded) SELECT * FROM ${daily_snapshot})
