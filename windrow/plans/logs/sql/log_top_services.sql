SELECT *, (row_number() OVER (PARTITION BY project, hour_ts ORDER BY n_lines DESC, service))::INT AS rank
FROM (
    SELECT concat(project) AS project, date_trunc('hour', ts) AS hour_ts, concat(service) AS service,
        count(DISTINCT line_id) AS n_lines
    FROM log_lines
    GROUP BY ALL
)
QUALIFY rank <= 10
