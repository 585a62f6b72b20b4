WITH bars AS (
    SELECT symbol, trade_date, close_price, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM published_bars QUALIFY isfinite(close_price) AND close_price > 0
), breakouts AS (
    SELECT symbol, first_date AS trade_date, side, unnest([1, 5, 20]) AS horizon FROM ${band_excursions}
)
SELECT commodity, side, horizon, count(*) AS breakouts,
       avg((later.close_price / b.close_price - 1) * 100) AS mean_return_pct,
       median((later.close_price / b.close_price - 1) * 100) AS median_return_pct,
       avg((later.close_price > b.close_price)::INT) AS share_up
FROM breakouts JOIN instruments USING (symbol) JOIN bars b USING (symbol, trade_date)
JOIN bars later ON later.symbol = b.symbol AND later.n = b.n + horizon
GROUP BY ALL
