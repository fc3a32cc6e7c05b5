SELECT project, service, tick_ts, count(*) AS n_lines, count(DISTINCT container) AS n_containers,
    n_lines / 300 AS rate, rate / n_containers AS avg_container_rate
FROM {{five_minute_lines}}
GROUP BY project, service, tick_ts
