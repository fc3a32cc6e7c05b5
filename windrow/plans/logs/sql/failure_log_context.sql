WITH failures AS (
    SELECT label['task_name'] AS task_name, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, sum(gain) AS failures
    FROM {{ordered_samples}}
    WHERE metric = 'weather_task_total' AND label['status'] = 'failure' AND task_name != ''
    GROUP BY ALL
    HAVING failures > 0
), errors AS (
    SELECT DISTINCT * FROM log_lines WHERE service = 'celery-worker' AND line ILIKE '%error%'
)
SELECT task_name, window_start, failures, count(line_id) AS n_lines,
    first(line_id ORDER BY ts, line_id) AS first_line_id
FROM failures LEFT JOIN errors ON time_bucket(INTERVAL 5 MINUTES, ts) = window_start AND contains(line, task_name)
GROUP BY ALL
