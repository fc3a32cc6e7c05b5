SELECT source, max(ts) FILTER (success) AS last_success, max(ts) FILTER (NOT success) AS last_failure,
    coalesce(list_position(list(success ORDER BY ts DESC, event_id DESC), true) - 1, count(*)) AS consecutive_failures,
    count(*) AS total_ingestions, count(*) FILTER (success) AS total_successes,
    count(*) FILTER (NOT success) AS total_failures,
    coalesce(avg(latency_seconds) FILTER (success), 0) AS avg_latency_seconds,
    coalesce(list(error ORDER BY ts, event_id) FILTER (NOT success AND error != ''), [])[-10:] AS recent_errors
FROM (SELECT DISTINCT * FROM ingest_events)
GROUP BY source
