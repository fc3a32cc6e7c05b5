WITH running AS (
    SELECT event_id, source, ts, success, count(*) OVER so_far AS total_ingestions,
        count(*) FILTER (success) OVER so_far AS total_successes,
        coalesce(avg(latency_seconds) FILTER (success) OVER so_far, 0) AS avg_latency_seconds,
        max(ts) FILTER (success) OVER so_far AS last_success
    FROM (SELECT DISTINCT * FROM ingest_events)
    WINDOW so_far AS (PARTITION BY source ORDER BY ts, event_id)
)
SELECT event_id, source, ts, total_ingestions, total_successes,
    count(*) FILTER (NOT success) OVER (PARTITION BY source, total_successes ORDER BY ts, event_id)
        AS consecutive_failures,
    avg_latency_seconds, last_success
FROM running
