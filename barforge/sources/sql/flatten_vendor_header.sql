WITH frames AS (SELECT *, row_number() OVER () AS row_no FROM vendor_frames),
flat AS (
    SELECT row_no, frame_id, bar_date, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS place
    FROM frames
)
SELECT frame_id, ticker AS symbol, bar_date AS "Date",
       first(amount ORDER BY place) FILTER (field_name = 'Open') AS "Open",
       first(amount ORDER BY place) FILTER (field_name = 'High') AS "High",
       first(amount ORDER BY place) FILTER (field_name = 'Low') AS "Low",
       first(amount ORDER BY place) FILTER (field_name = 'Close') AS "Close",
       first(amount ORDER BY place) FILTER (field_name = 'Volume') AS "Volume"
FROM flat WHERE ticker IS NOT NULL GROUP BY row_no, frame_id, ticker, bar_date
