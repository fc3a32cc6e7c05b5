WITH hours AS (
    SELECT request_id, cycle_ts,
        list(struct_pack(hour, valid_ts, temperature_f, wind_mph, wind_direction, precipitation_mm_h) ORDER BY hour)
            AS hourly
    FROM {{point_forecast}}
    GROUP BY ALL
), days AS (
    SELECT request_id,
        list(struct_pack(day, forecast_date, high_f, low_f, precipitation_probability) ORDER BY day) AS daily
    FROM {{point_forecast_outlook}}
    GROUP BY ALL
)
SELECT request_id, cycle_ts, {name: place, lat: coordinates[1], lon: coordinates[2]} AS location,
    hourly[1] AS current, hourly, daily
FROM hours
JOIN days USING (request_id)
JOIN service_requests USING (request_id)
JOIN {{request_validation}} USING (request_id)
