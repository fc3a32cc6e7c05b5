SELECT concat(project) AS project, window_start, count(DISTINCT line_id) AS n_errors, n_errors / 300 AS rate
FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM log_lines)
WHERE line ILIKE '%error%' AND window_start + INTERVAL 15 MINUTES <= (SELECT max(ts) FROM log_lines)
GROUP BY concat(project), window_start
