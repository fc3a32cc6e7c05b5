SELECT concat(project) AS project, date_trunc('minute', ts) AS minute_ts, concat(level) AS level, count(*) AS n_lines
FROM {{parsed_lines}}
WHERE regexp_matches(line, '(?i)error|warn|info|debug')
GROUP BY ALL
