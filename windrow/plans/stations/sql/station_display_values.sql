WITH known AS (
    SELECT DISTINCT report_id, station, valid_ts,
        CASE WHEN isfinite(temperature) THEN temperature END AS fahrenheit,
        CASE WHEN isfinite(wind_speed) THEN wind_speed END AS knots,
        CASE WHEN isfinite(precipitation) THEN precipitation END AS inches,
        CASE WHEN isfinite(pressure) THEN pressure END AS hpa,
        CASE WHEN isfinite(visibility) THEN visibility END AS miles
    FROM station_obs
)
SELECT report_id, CASE WHEN upper(station)[1] IN ('K', 'P') THEN '' ELSE 'K' END || upper(station) AS station, valid_ts,
    (fahrenheit - 32) * 5 / 9 AS temperature_c, knots / 1.94384 * 2.23694 AS wind_mph, inches * 25.4 AS precipitation_mm,
    hpa * 0.02953 AS pressure_inhg, miles * 1.609344 AS visibility_km,
    date_trunc('hour', valid_ts) + INTERVAL 105 MINUTES AS next_forecast_at
FROM known
