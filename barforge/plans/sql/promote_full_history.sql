WITH products AS (
    SELECT product,
           CASE WHEN bool_or(trade_date IS NULL) THEN 'missing_symbol'
                WHEN bool_or(close_price IS NULL OR isnan(close_price) OR close_price < 0.01 OR volume < 0)
                THEN 'audit_failed' ELSE 'published' END AS status,
           min(trade_date) AS first_date, max(trade_date) AS last_date, count(trade_date) AS raw_rows
    FROM instruments LEFT JOIN raw_bars USING (symbol) GROUP BY product
), members AS (SELECT symbol, products.* FROM instruments JOIN products USING (product)),
promoted AS (
    SELECT symbol, trade_date FROM published_bars JOIN members USING (symbol)
    WHERE status <> 'published' OR trade_date NOT BETWEEN first_date AND last_date
    UNION ALL
    SELECT symbol, trade_date FROM raw_bars JOIN members USING (symbol) WHERE status = 'published'
), per_symbol AS (
    SELECT members.*, count(*) FILTER (trade_date BETWEEN first_date AND last_date) AS in_range, count(trade_date) AS n
    FROM members LEFT JOIN promoted USING (symbol) GROUP BY ALL
)
SELECT product, status, first_date, last_date, raw_rows, sum(in_range)::BIGINT AS published_rows,
       sum(greatest(n - 19, 0))::BIGINT AS metric_rows
FROM per_symbol GROUP BY ALL
