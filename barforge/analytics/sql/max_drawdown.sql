WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS high FROM ${priced_bars}
), worst AS (
    SELECT symbol, 1 - close_price / high AS max_drawdown, if(max_drawdown > 0, trade_date, NULL) AS trough_date,
           high AS peak
    FROM bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, trade_date) = 1
)
SELECT symbol, max_drawdown, min(trade_date) FILTER (close_price = peak AND trade_date < trough_date) AS peak_date,
       trough_date, min(trade_date) FILTER (close_price >= peak AND trade_date > trough_date) AS recovery_date
FROM worst JOIN bars USING (symbol) GROUP BY ALL
