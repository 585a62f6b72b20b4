SELECT DISTINCT delivery_id, volume FROM ${cleaned_log}
