WITH files AS (
    SELECT *, string_split(string_split_regex(file_text, '\r?\n')[1], ',') AS header
    FROM vendor_files WHERE file_format = 'csv'
), present AS (
    SELECT DISTINCT file_id, if(f = 'Datetime' AND 'Date' NOT IN header, 'Date', f) AS field_name, true AS found
    FROM (SELECT *, unnest(header) AS f FROM files) WHERE f <> ''
), expected AS (
    SELECT file_id, unnest(['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']) AS field_name,
           true AS wanted
    FROM files
)
SELECT file_id, field_name, if(wanted, 'missing', 'unexpected') AS drift, symbol, received_at
FROM (SELECT * FROM present FULL JOIN expected USING (file_id, field_name)) JOIN files USING (file_id)
WHERE found IS NULL OR wanted IS NULL
