SELECT symbol, trade_date, count(DISTINCT delivery_id) AS occurrences,
       symbol IS NULL OR trade_date IS NULL AS lacks_value
FROM ${cleaned_log} GROUP BY symbol, trade_date HAVING occurrences > 1 OR lacks_value
