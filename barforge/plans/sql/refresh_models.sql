WITH republished AS ${publish_all_symbols}
SELECT * FROM (WITH published_bars AS (SELECT * FROM republished) SELECT * FROM ${daily_snapshot})
