WITH rules (alert, metric, side, threshold, hold) AS (
    VALUES ('NoActiveWorkers', 'weather_active_workers', 0, 0, 5),
        ('LowWorkerCount', 'weather_active_workers', -1, 2, 10),
        ('HighQueueDepth', 'weather_queue_depth', 1, 100, 10),
        ('CriticalQueueDepth', 'weather_queue_depth', 1, 500, 5),
        ('LowQCPassRate', 'weather_qc_pass_rate', -1, 80, 15),
        ('CriticalQCPassRate', 'weather_qc_pass_rate', -1, 50, 5),
        ('RedisHighConnections', 'redis_connected_clients', 1, 100, 10),
        ('HighStorageUsage', 'weather_storage_used_bytes', 1, 107374182400, 10)
), breaches AS (
    FROM {{gauge_values}} JOIN rules USING (metric)
    WHERE sign(value - threshold) = side AND (alert != 'HighStorageUsage' OR label['storage_type'] = 'local_tmp')
)
SELECT *, if(alert = 'NoActiveWorkers' OR alert LIKE 'Critical%', 'critical', 'warning') AS severity
FROM {{alert_episodes}}
