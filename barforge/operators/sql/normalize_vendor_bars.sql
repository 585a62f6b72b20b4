-- JSON has no infinite numbers, so the payload holds them as text.
SELECT * EXCLUDE (fetched_at), 'vendor' AS source,
       json_object('symbol', symbol, 'trade_date', trade_date, 'open', open_price, 'high', high_price,
                   'low', low_price, 'close', close_price, 'volume', volume)
           .regexp_replace(':(-?Infinity|NaN)\b', ':"\1"', 'g') AS raw_payload,
       fetched_at
FROM (SELECT DISTINCT * FROM ${drop_undated_rows})
