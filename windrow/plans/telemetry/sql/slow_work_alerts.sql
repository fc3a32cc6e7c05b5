WITH rules (alert, histogram, minutes, threshold, hold) AS (
    VALUES ('SlowDownloads', 'weather_download_duration_seconds', 5, 300, 10),
        ('SlowProcessing', 'weather_processing_duration_seconds', 5, 600, 10),
        ('SlowTaskExecution', 'weather_task_duration_seconds', 10, 1800, 15)
), breaches AS (
    SELECT alert, job, instance, labels, tick_ts, threshold, hold
    FROM {{ten_minute_windows}} JOIN rules ON metric IN (histogram || '_sum', histogram || '_count')
    WHERE ts > tick_ts - to_minutes(minutes) AND (alert != 'SlowTaskExecution' OR label['status'] = 'success')
    GROUP BY ALL
    HAVING sum(gain) FILTER (suffix(metric, '_sum')) / nullif(sum(gain) FILTER (suffix(metric, '_count')), 0)
        > threshold
)
SELECT * FROM {{alert_episodes}}
