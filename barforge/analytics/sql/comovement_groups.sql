WITH RECURSIVE series AS (SELECT symbol, commodity FROM instruments WHERE expiry_date IS NULL),
moves AS (SELECT * FROM ${returns} JOIN series USING (symbol)),
linked AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other FROM moves a JOIN moves b USING (commodity, trade_date)
    WHERE a.symbol <> b.symbol GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.clipped) < max(a.clipped) AND min(b.clipped) < max(b.clipped)
       AND corr(a.clipped, b.clipped) >= 0.9
), connected(symbol, member) AS (
    SELECT symbol, symbol FROM series
    UNION
    SELECT c.symbol, other FROM connected c JOIN linked ON linked.symbol = member
)
SELECT symbol, commodity, min(member) AS group_symbol, count(DISTINCT member) AS group_size,
       count(DISTINCT other) AS links
FROM series JOIN connected USING (symbol) LEFT JOIN linked USING (symbol) GROUP BY ALL
