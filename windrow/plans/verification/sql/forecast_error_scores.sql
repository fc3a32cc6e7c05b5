WITH errors AS (
    SELECT model, fhr, unnest([
        {variable: 'temperature', error: tmp - 273.15 - (temperature - 32) * 5 / 9},
        {variable: 'wind_speed', error: wind - wind_speed / 1.94384}
    ], recursive := true)
    FROM {{forecast_observation_pairs}}
)
SELECT model, variable, fhr, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors
WHERE isfinite(error)
GROUP BY ALL
