-- The distinct finite samples, each with its gain on the one before and the first tick at which it counts.
SELECT *, lag(ts) OVER series AS previous_ts, value < lag(value) OVER series AS is_reset,
    if(is_reset, value, value - lag(value) OVER series) AS gain,
    time_bucket(INTERVAL 30 SECONDS, ts - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECONDS AS first_tick,
    map(regexp_extract_all(labels, '(\w+)="([^"]*)"', 1), regexp_extract_all(labels, '(\w+)="([^"]*)"', 2)) AS label
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(value))
WINDOW series AS (PARTITION BY metric, job, instance, labels ORDER BY ts)
