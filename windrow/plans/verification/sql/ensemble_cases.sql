-- The ensemble forecasts that have members and a finite observed value; k members show the event.
WITH matched AS (
    SELECT f.*,
        CASE variable WHEN 'temperature' THEN temperature WHEN 'wind_speed' THEN wind_speed ELSE precipitation END
            AS observed
    FROM {{usable_members}} AS f
    JOIN station_obs AS o
        ON o.station = f.station AND valid_ts > cycle_ts + to_hours(fhr - 1) AND valid_ts <= cycle_ts + to_hours(fhr)
    QUALIFY row_number() OVER (
        PARTITION BY f.station, cycle_ts, fhr, variable ORDER BY valid_ts DESC, report_id DESC
    ) = 1
)
SELECT *, len(list_filter(usable, lambda m: m > threshold)) AS k, (observed > threshold)::INT AS happened
FROM matched
WHERE n > 0 AND isfinite(observed)
