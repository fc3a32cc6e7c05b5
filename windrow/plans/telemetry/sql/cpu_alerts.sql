WITH rules (alert, threshold, hold) AS (
    VALUES ('HighCPUUsage', 80, 10), ('CriticalCPUUsage', 95, 5)
), breaches AS (
    SELECT *, '' AS labels FROM {{cpu_usage}} JOIN rules ON cpu_percent > threshold
)
SELECT * EXCLUDE (labels), if(alert LIKE 'Critical%', 'critical', 'warning') AS severity FROM {{alert_episodes}}
