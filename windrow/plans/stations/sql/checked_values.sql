-- The four checked variables in metric units, each with its change since the station's previous report.
WITH converted AS (
    SELECT station, valid_ts, report_id, unnest([
        {variable: 'temperature', raw: (temperature - 32) * 5 / 9, max_change: 10},
        {variable: 'wind_speed', raw: wind_speed / 1.94384::DOUBLE, max_change: 30},
        {variable: 'pressure', raw: pressure, max_change: 10},
        {variable: 'precipitation', raw: precipitation * 25.4::DOUBLE, max_change: NULL}
    ], recursive := true)
    FROM {{latest_reports}}
), changes AS (
    SELECT *, CASE WHEN NOT isnan(raw) THEN raw END AS value,
        abs(raw - lag(raw) OVER series) AS difference,
        lag(valid_ts) OVER series AS previous_ts,
        row_number() OVER series AS place
    FROM converted
    WINDOW series AS (PARTITION BY station, variable ORDER BY valid_ts)
)
SELECT *, CASE WHEN NOT isnan(difference) THEN difference END AS change,
    coalesce(change > max_change, false) AS step_flag,
    coalesce(variable = 'precipitation' AND value < 0, false) AS min_flag
FROM changes
