SELECT tick_ts, successes / 5 AS tasks_per_minute, 100 * successes / nullif(tasks, 0) AS success_percent,
    CASE WHEN success_percent >= 95 THEN 'green' WHEN success_percent >= 90 THEN 'yellow' WHEN tasks != 0 THEN 'red' END
        AS band
FROM (
    SELECT tick_ts, sum(gain) AS tasks, coalesce(sum(gain) FILTER (label['status'] = 'success'), 0) AS successes
    FROM {{five_minute_gains}}
    WHERE metric = 'weather_task_total'
    GROUP BY ALL
)
