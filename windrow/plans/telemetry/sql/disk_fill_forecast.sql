WITH windows AS (
    SELECT *, unnest(range(first_tick, first_tick + INTERVAL 1 HOUR, INTERVAL 30 SECONDS)) AS tick_ts
    FROM {{ordered_samples}}
    WHERE metric = 'node_filesystem_avail_bytes' AND label['mountpoint'] = '/'
), trends AS (
    SELECT job, instance, labels, tick_ts, count(*) AS n_samples,
        regr_intercept(value, epoch(ts - tick_ts)) + 86400 * regr_slope(value, epoch(ts - tick_ts)) AS predicted_bytes
    FROM windows
    GROUP BY ALL
    HAVING n_samples >= 2
)
SELECT *, CASE
    WHEN predicted_bytes >= 0 THEN 'inactive'
    WHEN count(*) FILTER (predicted_bytes < 0) OVER hold = 11 THEN 'firing'
    ELSE 'pending'
END AS state
FROM trends
WINDOW hold AS (PARTITION BY job, instance, labels ORDER BY tick_ts RANGE INTERVAL 5 MINUTES PRECEDING)
