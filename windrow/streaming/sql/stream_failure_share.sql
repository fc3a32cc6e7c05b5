SELECT source, window_start, count(*) AS n_events, count(*) FILTER (NOT success) AS n_failures,
    n_failures / n_events AS failure_share,
    CASE WHEN failure_share > 0.5 THEN 'critical' WHEN failure_share > 0.1 THEN 'warning' ELSE 'ok' END AS level
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, ts) - to_seconds(unnest(range(0, 300, 30))) AS window_start
    FROM (SELECT DISTINCT * FROM ingest_events)
)
GROUP BY source, window_start
