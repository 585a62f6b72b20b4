SELECT 'deliveries' AS feed, * EXCLUDE (delivery_id, run_id, fetched_at) FROM ${stream_ingest_bars}
UNION ALL SELECT 'files', * EXCLUDE (file_id) FROM ${ingest_vendor_files}
UNION ALL SELECT 'frames', * EXCLUDE (frame_id) FROM ${flatten_vendor_frames}
