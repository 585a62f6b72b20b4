WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(raw_payload AS JSON)) = 'OBJECT' THEN raw_payload::JSON END AS payload
    FROM raw_bars
), fields AS (
    SELECT symbol, trade_date, payload,
           unnest(['symbol', 'trade_date', 'open', 'high', 'low', 'close', 'volume']) AS field_name,
           unnest([symbol, trade_date::VARCHAR]) AS text,
           unnest([NULL, NULL, open_price, high_price, low_price, close_price, volume::DOUBLE]) AS number
    FROM parsed WHERE len(json_keys(payload)) > 0
), compared AS (
    SELECT *, json_type(payload, field_name) AS kind,
           CASE WHEN kind = 'NULL' THEN text IS NULL AND number IS NULL
                WHEN kind = 'VARCHAR' THEN (payload ->> field_name) = text
                WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(payload ->> field_name AS DOUBLE) = number
           END AS agrees
    FROM fields
)
SELECT symbol, trade_date, field_name, if(kind IS NULL, 'absent', 'differs') AS problem
FROM compared WHERE agrees IS NOT true
UNION ALL
SELECT symbol, trade_date, '*', if(payload IS NULL, 'unreadable', 'empty')
FROM parsed WHERE payload IS NULL OR len(json_keys(payload)) = 0
