SELECT *, n_errors / 300 AS rate, CASE
    WHEN n_errors <= 3000 THEN 'inactive'
    WHEN count(*) FILTER (n_errors > 3000) OVER hold = 6 THEN 'firing'
    ELSE 'pending'
END AS state
FROM (SELECT project, tick_ts, count(*) AS n_errors FROM {{five_minute_lines}} WHERE line ILIKE '%error%' GROUP BY ALL)
WINDOW hold AS (PARTITION BY project ORDER BY tick_ts RANGE INTERVAL 5 MINUTES PRECEDING)
