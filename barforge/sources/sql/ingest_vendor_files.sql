WITH files AS (SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM vendor_files),
csv_lines AS (
    SELECT file_id, symbol, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells
    FROM files WHERE file_format = 'csv'
), json_lines AS (
    SELECT file_id, symbol, try_cast(unnest(lines) AS JSON) AS line FROM files WHERE file_format = 'jsonl'
), texts AS (
    SELECT file_id, symbol,
           cells[coalesce(list_position(header, 'Date'), list_position(header, 'Datetime'))] AS day,
           [cells[list_position(header, f)] FOR f IN ['Open', 'High', 'Low', 'Close', 'Volume']] AS measures
    FROM csv_lines
    UNION ALL
    SELECT file_id, symbol, line ->> if(json_exists(line, 'Date'), 'Date', 'Datetime'),
           line ->> ['Open', 'High', 'Low', 'Close', 'Volume']
    FROM json_lines WHERE json_type(line) = 'OBJECT'
), dated AS (
    SELECT file_id, symbol, try_cast(day[:10] AS DATE) AS trade_date,
           [if(regexp_full_match(m, '[\s0-9eE.+-]+'), try_cast(m AS DOUBLE), NULL) FOR m IN measures] AS numbers,
           len([m FOR m IN measures IF m NOT IN ('', 'NaN')]) AS filled
    FROM texts WHERE regexp_matches(day, '^\d{4}-\d{2}-\d{2}') AND year(trade_date) > 0
)
SELECT file_id, symbol, trade_date, numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price,
       numbers[4] AS close_price, try_cast(trunc(numbers[5]) AS BIGINT) AS volume
FROM dated QUALIFY bool_and(filled = list_count(numbers)) OVER (PARTITION BY file_id)
