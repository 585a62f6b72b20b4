SELECT unnest(['parquet', 'csv', 'jsonl']) AS file_format, date_trunc('month', trade_date)::DATE AS month_start,
       count(*) AS bars, count(DISTINCT symbol) AS symbols, count(*) - count(close_price) AS null_closes,
       coalesce(sum(close_price) FILTER (isfinite(close_price)), 0) AS close_sum,
       sum(length(raw_payload))::BIGINT AS payload_chars, max(ingested_at) AS last_ingested_at
FROM raw_bars GROUP BY month_start
