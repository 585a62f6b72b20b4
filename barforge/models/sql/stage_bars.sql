SELECT * RENAME (source AS data_source), symbol || '-' || trade_date AS series_key FROM published_bars
