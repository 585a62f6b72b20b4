-- Each cutoff's series is told apart by putting the cutoff before its symbol.
WITH versions AS (
    SELECT *, NULL AS delivery_id FROM published_bars
    UNION ALL BY NAME
    SELECT * RENAME (fetched_at AS published_at) FROM ${keyed_deliveries}
    WHERE isfinite(close_price) AND close_price >= 0.01
), known AS (
    SELECT * FROM versions, (VALUES ('2024-07-01'), ('2025-02-01'), ('2025-03-01')) cutoffs(as_of)
    WHERE timezone('UTC', published_at) < as_of::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY as_of, symbol, trade_date ORDER BY published_at DESC, delivery_id DESC NULLS LAST) = 1
)
SELECT symbol[:10]::DATE AS as_of, symbol[11:] AS symbol, trade_date, close_price, sma_20, volatility, percent_b
FROM (
    WITH published_bars AS (SELECT * REPLACE (as_of || symbol AS symbol) FROM known)
    SELECT * FROM ${volatility_metrics}
)
