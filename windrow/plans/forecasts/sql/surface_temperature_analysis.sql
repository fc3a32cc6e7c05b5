WITH background AS (
    SELECT model, valid_ts, lat_idx, lon_idx, lat, lon, arg_max(value, cycle_ts) AS background_k
    FROM {{forecast_cells}}
    WHERE level_hpa = 0 AND variable = 'TMP' AND value IS NOT NULL
    GROUP BY ALL
), observed AS (
    SELECT times.valid_ts, lat, lon, temperature
    FROM (SELECT DISTINCT valid_ts FROM background) AS times
    JOIN station_obs AS report ON report.valid_ts > times.valid_ts - INTERVAL 1 HOUR AND report.valid_ts <= times.valid_ts
    QUALIFY row_number() OVER (PARTITION BY station, times.valid_ts ORDER BY report.valid_ts DESC, report_id DESC) = 1
), placed AS (
    SELECT model, valid_ts, lat AS station_lat, lon AS station_lon, temperature, floor((90 - lat) * n + 0.5) AS lat_idx,
        (floor(lon * n + 0.5) + 360 * n) % (360 * n) AS lon_idx
    FROM observed, (VALUES ('gfs', 4), ('hrrr', 8)) AS grids (model, n)
), departures AS (
    SELECT model, valid_ts, station_lat, station_lon,
        (temperature - 32) * 5 / 9 + 273.15::DOUBLE - background_k AS departure
    FROM placed JOIN background USING (model, valid_ts, lat_idx, lon_idx)
    WHERE abs(departure) <= 10
), weighted AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(station_lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(station_lat)) * sin(radians(station_lon - lon) / 2) ^ 2))) AS d,
        CASE WHEN d < 50 THEN (2500 - d * d) / (2500 + d * d) END AS weight
    FROM background LEFT JOIN departures USING (model, valid_ts)
)
SELECT model, valid_ts, lat_idx, lon_idx, background_k, count(weight) AS n_stations,
    background_k + coalesce(sum(weight * departure) / sum(weight), 0) AS analysis_k
FROM weighted
GROUP BY model, valid_ts, lat_idx, lon_idx, background_k
