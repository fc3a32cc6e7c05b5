SELECT *, 100 * (n_points - n_step - n_minimum) / nullif(n_points, 0) AS pass_rate,
    CASE WHEN pass_rate < 50 THEN 'critical' WHEN pass_rate < 80 THEN 'warning' WHEN n_points > 0 THEN 'ok' END AS level
FROM (
    SELECT station, valid_ts::DATE AS obs_date, count(value) AS n_points,
        count(*) FILTER (step_flag) AS n_step, count(*) FILTER (min_flag) AS n_minimum
    FROM {{checked_values}}
    GROUP BY ALL
)
