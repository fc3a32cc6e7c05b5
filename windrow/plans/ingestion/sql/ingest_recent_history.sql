SELECT event_id, row_number() OVER (ORDER BY ts DESC, event_id DESC) AS recency,
    source, ts, success, latency_seconds, store_path, error
FROM (SELECT DISTINCT * FROM ingest_events)
QUALIFY recency <= 1000
