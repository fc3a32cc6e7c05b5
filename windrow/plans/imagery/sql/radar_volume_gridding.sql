SELECT station, scan_ts, moment,
    floor((north + 230000) / 460)::INT AS grid_row, floor((east + 230000) / 460)::INT AS grid_col,
    avg(value) AS value, count(*) AS n_gates, unit
FROM {{radar_gates}}
WHERE grid_row BETWEEN 0 AND 999 AND grid_col BETWEEN 0 AND 999
GROUP BY ALL
