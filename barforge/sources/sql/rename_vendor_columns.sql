SELECT frame_id, symbol, "Date" AS trade_date, "Open" AS open_price, "High" AS high_price, "Low" AS low_price,
       "Close" AS close_price, "Volume" AS volume
FROM ${flatten_vendor_header}
