WITH long AS (
    FROM {{latest_reports}} UNPIVOT INCLUDE NULLS (
        raw FOR variable IN (temperature, dewpoint, wind_speed, wind_direction, precipitation, pressure, visibility)
    )
), described (variable, long_name, unit, metric_unit) AS (
    VALUES ('temperature', 'Temperature', 'F', 'celsius'), ('dewpoint', 'Dewpoint', 'F', 'celsius'),
        ('wind_speed', 'Wind Speed', 'kt', 'mps'), ('wind_direction', 'Wind Direction', 'deg', 'deg'),
        ('precipitation', 'Precipitation', 'in', 'mm'), ('pressure', 'Pressure', 'hPa', 'hpa'),
        ('visibility', 'Visibility', 'mi', 'km')
)
SELECT station, valid_ts, variable, long_name, CASE WHEN NOT isnan(raw) THEN raw END AS value, unit,
    CASE unit
        WHEN 'F' THEN (value - 32) * 5 / 9
        WHEN 'kt' THEN value / 1.94384
        WHEN 'in' THEN value * 25.4
        WHEN 'mi' THEN value * 1.609344
        ELSE value
    END AS metric_value,
    metric_unit
FROM long JOIN described USING (variable)
