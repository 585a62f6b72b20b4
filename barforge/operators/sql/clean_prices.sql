SELECT DISTINCT delivery_id, open_price, high_price, low_price, close_price FROM ${cleaned_log}
