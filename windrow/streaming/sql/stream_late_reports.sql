WITH reports AS (
    SELECT DISTINCT *, date_trunc('hour', valid_ts) AS hour_ts, received_at > hour_ts + INTERVAL 3 HOURS AS is_late
    FROM station_obs
)
SELECT station, hour_ts, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
    max(wind_speed) FILTER (NOT is_late AND isfinite(wind_speed)) AS max_wind_speed
FROM reports
GROUP BY ALL
