WITH rules (alert, metric, subject, minutes, threshold, hold) AS (
    VALUES ('HighTaskFailureRate', 'weather_task_total', 'task_name', 5, 0.1, 5),
        ('CriticalTaskFailureRate', 'weather_task_total', 'task_name', 5, 0.5, 2),
        ('HighDownloadFailureRate', 'weather_download_total', 'source', 10, 0.2, 5)
), breaches AS (
    SELECT alert, job, instance, concat(label[subject]) AS labels, tick_ts, threshold, hold
    FROM {{ten_minute_windows}} JOIN rules USING (metric)
    WHERE ts > tick_ts - to_minutes(minutes)
    GROUP BY ALL
    HAVING sum(gain) FILTER (label['status'] = 'failure') / nullif(sum(gain), 0) > threshold
)
SELECT * RENAME (labels AS subject) FROM {{alert_episodes}}
