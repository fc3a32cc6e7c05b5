WITH points AS (
    SELECT valid_ts AS ts, lat, lon, temperature FROM {{latest_reports}} WHERE isfinite(temperature)
    UNION ALL BY NAME
    SELECT scan_ts AS ts, lat, lon, value AS dbz FROM {{radar_gates}} WHERE moment = 'reflectivity'
    UNION ALL BY NAME
    SELECT scan_ts AS ts, 90 - y / 8 AS lat, x / 8 AS lon, value AS infrared
    FROM {{image_pixels}}
    WHERE band = 13 AND regexp_matches(variable, 'Rad|CMI') AND value IS NOT NULL
)
SELECT date_trunc('hour', ts) AS hour_ts, floor((90 - lat) * 4 + 0.5)::INT AS lat_idx,
    (floor(lon * 4 + 0.5)::INT + 1440) % 1440 AS lon_idx,
    count(temperature) AS n_reports, count(dbz) AS n_gates, count(infrared) AS n_pixels,
    avg(temperature) AS mean_temperature, max(dbz) AS max_dbz, avg(infrared) AS mean_infrared
FROM points
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
