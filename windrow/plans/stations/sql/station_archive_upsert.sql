WITH versions AS (
    SELECT *, false AS is_update FROM {{latest_reports}}
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM {{revised_reports}}
)
SELECT station, valid_ts,
    if(isnan(temperature), NULL, temperature) AS temperature,
    if(isnan(dewpoint), NULL, dewpoint) AS dewpoint,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
    if(isnan(wind_direction), NULL, wind_direction) AS wind_direction,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(pressure), NULL, pressure) AS pressure,
    if(isnan(visibility), NULL, visibility) AS visibility,
    CASE WHEN count(*) OVER report = 2 THEN 'updated' WHEN is_update THEN 'inserted' ELSE 'kept' END AS action
FROM versions
WINDOW report AS (PARTITION BY station, valid_ts)
QUALIFY is_update = max(is_update) OVER report
