WITH rules (alert, counters, minutes, side, threshold, hold) AS (
    VALUES ('NoTasksExecuting', ['weather_task_total'], 10, 0, 0, 15),
        ('HighErrorRate', ['weather_errors_total'], 5, 1, 300, 5),
        ('CriticalErrorRate', ['weather_errors_total'], 5, 1, 1500, 2),
        ('HighNetworkErrors', ['node_network_transmit_errs_total', 'node_network_receive_errs_total'], 5, 1, 3000, 5)
), breaches AS (
    SELECT alert, job, instance, labels, tick_ts, counters, side, threshold, hold
    FROM {{ten_minute_windows}} JOIN rules ON list_contains(counters, metric)
    WHERE ts > tick_ts - to_minutes(minutes) AND gain IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT metric) = len(counters) AND sign(sum(gain) - threshold) = side
)
SELECT *, if(alert LIKE 'Critical%', 'critical', 'warning') AS severity FROM {{alert_episodes}}
