WITH intervals (source, minutes) AS (
    VALUES ('gfs', 360), ('hrrr', 60), ('goes', 5), ('nexrad', 5), ('asos', 60)
), checks AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS check_ts
    FROM ingest_events
), seen AS (
    SELECT i.source, minutes, check_ts, count(ts) AS n_events, max(ts) FILTER (success) AS last_success
    FROM (FROM intervals, checks) AS i
    LEFT JOIN ingest_events AS e ON e.source = i.source AND ts <= check_ts
    GROUP BY ALL
)
SELECT source, check_ts, last_success, epoch(check_ts - last_success) / 60 AS minutes_since, CASE
    WHEN n_events = 0 THEN 'no_data'
    WHEN last_success IS NULL THEN 'no_success'
    WHEN minutes_since > 2 * minutes THEN 'missing'
    ELSE 'ok'
END AS status
FROM seen
