WITH converted AS (
    SELECT station, valid_ts, unnest([
        {variable: 'temperature', value: (temperature - 32) * 5 / 9},
        {variable: 'wind_speed', value: wind_speed / 1.94384::DOUBLE},
        {variable: 'pressure', value: pressure},
        {variable: 'precipitation', value: precipitation * 25.4::DOUBLE}
    ], recursive := true)
    FROM {{revised_reports}}
), compared AS (
    SELECT *, abs(value - lag(value) OVER series) AS change, count(value) OVER series AS values_so_far
    FROM converted
    WINDOW series AS (PARTITION BY station, variable ORDER BY valid_ts)
)
SELECT station, variable, count(*) AS n_reports,
    count(*) FILTER (
        CASE variable WHEN 'precipitation' THEN value < 0 WHEN 'wind_speed' THEN change > 30 ELSE change > 10 END
    ) AS n_flagged,
    count(*) FILTER (value IS NULL AND values_so_far > 0) AS n_filled
FROM compared
GROUP BY ALL
