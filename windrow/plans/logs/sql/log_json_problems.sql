SELECT concat(project) AS project, date_trunc('hour', ts) AS hour_ts, concat(logger) AS logger, level,
    count(*) AS n_lines, max(ts) AS last_ts, last(message ORDER BY ts, line_id) AS last_message
FROM {{parsed_lines}}
WHERE service = 'celery-worker' AND level IN ('ERROR', 'WARNING')
GROUP BY ALL
