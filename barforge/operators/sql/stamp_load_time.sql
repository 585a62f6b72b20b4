SELECT * EXCLUDE (raw_payload, ingested_at), TIMESTAMPTZ '2025-04-02 00:00:00+00' AS published_at FROM raw_bars
