SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY service, hour_ts) AS share,
    status BETWEEN 400 AND 599 AS is_failure
FROM (
    SELECT service, date_trunc('hour', ts) AS hour_ts,
        try_cast(regexp_extract(line, '(status=|" )(\d{3})(\D|$)', 2) AS INT) AS status,
        count(DISTINCT line_id) AS n_requests
    FROM log_lines
    WHERE service IN ('backend', 'frontend') AND status IS NOT NULL
    GROUP BY ALL
)
