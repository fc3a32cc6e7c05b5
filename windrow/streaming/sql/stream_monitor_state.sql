WITH events AS (
    SELECT *, count(*) FILTER (success) OVER (PARTITION BY source, feed ORDER BY ts, event_id) AS successes
    FROM (SELECT DISTINCT * REPLACE (concat(feed) AS feed) FROM ingest_events)
), streaks AS (
    SELECT *, count(*) FILTER (NOT success) OVER (PARTITION BY source, feed, successes ORDER BY ts, event_id) AS streak
    FROM events
)
SELECT source, feed, count(*) AS total_ingestions, count(*) FILTER (NOT success) AS total_failures,
    max(ts) FILTER (success) AS last_success, max(ts) FILTER (NOT success) AS last_failure,
    coalesce(avg(latency_seconds) FILTER (success), 0) AS avg_latency_seconds,
    last(streak ORDER BY ts, event_id) AS consecutive_failures, count(*) FILTER (streak >= 3) AS n_alerts,
    coalesce(list(error ORDER BY ts, event_id) FILTER (NOT success AND error != ''), [])[-10:] AS recent_errors
FROM streaks
GROUP BY ALL
