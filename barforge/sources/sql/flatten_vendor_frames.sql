SELECT frame_id, symbol, trade_date, nullif(COLUMNS('_price'), 'NaN'), try_cast(trunc(volume) AS BIGINT) AS volume
FROM ${rename_vendor_columns} WHERE trade_date IS NOT NULL
