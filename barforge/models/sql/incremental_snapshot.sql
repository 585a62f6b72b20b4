WITH republished AS ${publish_date_range}
SELECT * FROM (WITH published_bars AS (SELECT * FROM republished) SELECT * FROM ${daily_snapshot})
