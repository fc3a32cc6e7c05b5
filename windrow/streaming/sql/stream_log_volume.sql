SELECT concat(project) AS project, concat(service) AS service, date_trunc('minute', ts) AS window_start,
    count(*) AS n_lines, count(*) FILTER (regexp_matches(line, '(?i)error|exception|fail')) AS n_errors
FROM (SELECT DISTINCT * FROM log_lines)
GROUP BY ALL
