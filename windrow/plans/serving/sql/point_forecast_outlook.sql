WITH days AS (
    SELECT *, ts::DATE + day::INT AS forecast_date FROM {{located_requests}}, range(7) AS steps(day)
), dated AS (
    SELECT *, valid_ts::DATE AS forecast_date, (tmp - 273.15) * 9 / 5 + 32 AS fahrenheit FROM {{surface_fields}}
)
SELECT request_id, day::INT AS day, cycle_ts, forecast_date, max(fahrenheit) AS high_f, min(fahrenheit) AS low_f,
    100 * avg((prate > 0)::INT) AS precipitation_probability
FROM days LEFT JOIN dated USING (model, cycle_ts, lat_idx, lon_idx, forecast_date)
GROUP BY ALL
