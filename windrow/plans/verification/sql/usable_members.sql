-- The distinct ensemble forecasts with their usable members and their variable's event threshold.
SELECT DISTINCT station, cycle_ts, fhr, variable, list_filter(members, lambda m: isfinite(m))::DOUBLE[] AS usable,
    len(usable) AS n, CASE variable WHEN 'temperature' THEN 32 WHEN 'wind_speed' THEN 50 ELSE 25 / 25.4 END AS threshold
FROM ensemble_forecasts
