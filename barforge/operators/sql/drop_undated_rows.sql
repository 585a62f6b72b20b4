SELECT * FROM ${cleaned_log} WHERE trade_date IS NOT NULL
