-- Each distinct line at every full minute whose five-minute window holds it.
SELECT * REPLACE (concat(project) AS project, concat(service) AS service, concat(container) AS container),
    date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + to_minutes(unnest(range(1, 6))) AS tick_ts
FROM (SELECT DISTINCT * FROM log_lines)
