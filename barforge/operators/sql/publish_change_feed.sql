WITH paired AS (
    SELECT symbol, trade_date, p.close_price AS old_close, r.close_price AS new_close,
           CASE WHEN p.source IS NULL THEN 'insert' WHEN r.source IS NULL THEN 'delete' ELSE 'update' END AS kind,
           concat_ws(',', if(p.open_price IS DISTINCT FROM r.open_price, 'open_price', NULL),
                          if(p.high_price IS DISTINCT FROM r.high_price, 'high_price', NULL),
                          if(p.low_price IS DISTINCT FROM r.low_price, 'low_price', NULL),
                          if(p.close_price IS DISTINCT FROM r.close_price, 'close_price', NULL),
                          if(p.volume IS DISTINCT FROM r.volume, 'volume', NULL),
                          if(p.source <> r.source, 'source', NULL)) AS changed
    FROM published_bars p FULL JOIN raw_bars r USING (symbol, trade_date)
)
SELECT symbol, trade_date, kind AS change_type, if(kind = 'update', changed, NULL) AS changed_columns,
       old_close, new_close
FROM paired WHERE kind <> 'update' OR changed <> ''
