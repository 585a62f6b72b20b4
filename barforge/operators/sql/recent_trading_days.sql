WITH days AS (
    SELECT symbol, least(DATE '2025-01-31', expiry_date) - unnest(range(70))::INT AS trade_date FROM instruments
), numbered AS (
    SELECT *, 46 - row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)::INT AS day_no
    FROM days WHERE isodow(trade_date) <= 5
)
SELECT symbol, trade_date, day_no, source IS NOT NULL AS is_published
FROM numbered LEFT JOIN published_bars USING (symbol, trade_date) WHERE day_no >= 1
