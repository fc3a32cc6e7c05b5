WITH reports AS (
    SELECT *, date_trunc('hour', valid_ts) AS hour_ts FROM {{latest_reports}}
), axis AS (
    SELECT station, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM reports
    GROUP BY station
)
SELECT station, hour_ts, count(report_id) AS n_reports,
    avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
    avg(pressure) FILTER (isfinite(pressure)) AS mean_pressure,
    max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind_speed,
    max(precipitation) FILTER (isfinite(precipitation)) AS max_precipitation
FROM axis LEFT JOIN reports USING (station, hour_ts)
GROUP BY ALL
