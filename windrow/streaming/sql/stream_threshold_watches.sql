WITH readings AS (
    UNPIVOT (SELECT DISTINCT * FROM station_obs)
    ON temperature, dewpoint, wind_speed, wind_direction, precipitation, pressure, visibility
    INTO NAME variable VALUE value
), watches AS (
    SELECT DISTINCT request_id, ts, variable, threshold, unnest(feeds) AS station
    FROM service_requests
    WHERE kind = 'watch' AND isfinite(threshold)
)
SELECT request_id, station, valid_ts::DATE AS obs_date, count(*) AS n_reports, min(valid_ts) AS first_ts,
    max(value) AS peak_value
FROM readings JOIN watches USING (station, variable)
WHERE valid_ts >= ts AND isfinite(value) AND value > threshold
GROUP BY ALL
