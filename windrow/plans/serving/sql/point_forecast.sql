WITH hours AS (
    SELECT *, date_trunc('hour', ts) + to_hours(hour) AS valid_ts FROM {{located_requests}}, range(24) AS steps(hour)
)
SELECT request_id, hour::INT AS hour, cycle_ts, valid_ts, (tmp - 273.15) * 9 / 5 + 32 AS temperature_f,
    wind * 2.23694 AS wind_mph, wind_from AS wind_direction, prate * 3600 AS precipitation_mm_h
FROM hours LEFT JOIN {{surface_fields}} USING (model, cycle_ts, lat_idx, lon_idx, valid_ts)
