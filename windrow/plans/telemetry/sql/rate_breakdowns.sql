WITH shown AS (
    SELECT *, CASE
        WHEN metric = 'weather_download_total' THEN ['downloads', concat(label['source'])]
        WHEN metric = 'weather_task_total' AND label['status'] = 'failure'
            THEN ['failing_tasks', concat(label['task_name'])]
        WHEN metric = 'weather_errors_total' THEN ['errors', concat(label['component'], '/', label['error_type'])]
    END AS place
    FROM {{five_minute_gains}}
)
SELECT place[1] AS panel, place[2] AS group_name, tick_ts, count(DISTINCT (job, instance, labels)) AS n_series,
    sum(gain) / 300 AS sum_rate, sum_rate / n_series AS avg_rate
FROM shown
WHERE place IS NOT NULL
GROUP BY place, tick_ts
