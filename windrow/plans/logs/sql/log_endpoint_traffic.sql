WITH requests AS (
    SELECT DISTINCT line_id, ts, regexp_extract(
        line, '"([A-Z]+) ([^ "?]+)[^ "]* HTTP/[0-9.]+" (\d{3})\b(?: (\d+)\b)?', ['method', 'path', 'status', 'bytes']
    ) AS request
    FROM log_lines
)
SELECT request.method, request.path, date_trunc('hour', ts) AS hour_ts, count(*) AS n_requests,
    count(*) FILTER (request.status[1] IN ('4', '5')) AS n_failures,
    try_cast(sum(coalesce(try_cast(request.bytes AS BIGINT), 0)) AS BIGINT) AS bytes_sent
FROM requests
WHERE request.method != ''
GROUP BY ALL
