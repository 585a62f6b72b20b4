WITH bars AS (
    SELECT b.*, date_trunc('month', trade_date)::DATE AS month_start,
           coalesce(commodity, 'unlisted') AS family, coalesce(product, 'unlisted') AS member
    FROM ${framed_bars} b LEFT JOIN instruments USING (symbol)
)
SELECT month_start,
       CASE grouping(family, member) WHEN 0 THEN 'product' WHEN 1 THEN 'commodity' ELSE 'market' END AS tier,
       coalesce(family, '*') AS commodity, coalesce(member, '*') AS product, count(*) AS bars,
       count(DISTINCT symbol) AS symbols, coalesce(sum(volume), 0)::BIGINT AS total_volume,
       avg(daily_return_pct) AS mean_return_pct, count(*) FILTER (side = 'above') AS bars_above,
       count(*) FILTER (side = 'below') AS bars_below
FROM bars GROUP BY month_start, ROLLUP (family, member)
