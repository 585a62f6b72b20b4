SELECT symbol, trade_date,
       json_object('symbol', symbol, 'trade_date', trade_date, 'open', open_price, 'high', high_price,
                   'low', low_price, 'close', close_price, 'volume', volume)
           .regexp_replace(':(-?Infinity|NaN)\b', ':"\1"', 'g') AS raw_payload
FROM raw_bars
