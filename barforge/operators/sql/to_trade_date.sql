SELECT DISTINCT delivery_id, trade_date FROM ${cleaned_log}
