WITH rules (alert, resource, threshold, hold) AS (
    VALUES ('HighMemoryUsage', 'memory', 80, 10), ('CriticalMemoryUsage', 'memory', 95, 5),
        ('HighDiskUsage', 'disk', 80, 10), ('CriticalDiskUsage', 'disk', 95, 5), ('RedisHighMemory', 'redis', 80, 10)
), breaches AS (
    FROM {{resource_usage}} JOIN rules USING (resource)
    WHERE total_bytes > 0 AND used_percent > threshold
        AND (resource != 'disk' OR regexp_matches(labels, '(^|",)mountpoint="/"'))
)
SELECT *, if(alert LIKE 'Critical%', 'critical', 'warning') AS severity FROM {{alert_episodes}}
