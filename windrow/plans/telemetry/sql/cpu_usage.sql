WITH cores AS (
    SELECT job, instance, labels, tick_ts, arg_max(gain / epoch(ts - previous_ts), ts) AS idle
    FROM {{ten_minute_windows}}
    WHERE in_five_minutes AND metric = 'node_cpu_seconds_total' AND label['mode'] = 'idle'
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT job, instance, tick_ts, count(*) AS n_cores, 100 - 100 * avg(idle) AS cpu_percent,
    100 - 100 * min(idle) AS busiest_core_percent
FROM cores
GROUP BY ALL
