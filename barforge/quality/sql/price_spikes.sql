WITH framed AS (
    SELECT symbol, trade_date, close_price, list(close_price) OVER (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS closes
    FROM raw_bars WHERE isfinite(close_price) AND close_price > 0
), centred AS (SELECT *, list_median(closes) AS median_close FROM framed WHERE len(closes) >= 11),
scaled AS (SELECT *, list_median([abs(c - median_close) FOR c IN closes]) AS mad FROM centred)
SELECT * EXCLUDE (closes), abs(close_price - median_close) / (1.4826 * mad) AS score
FROM scaled WHERE mad > 0 AND score > 5
