-- The surface variables side by side, per model, cycle, forecast hour and cell.
SELECT model, cycle_ts, fhr, lat_idx, lon_idx, valid_ts, lat, lon,
    max(value) FILTER (variable = 'TMP') AS tmp,
    max(value) FILTER (variable = 'UGRD') AS u,
    max(value) FILTER (variable = 'VGRD') AS v,
    max(value) FILTER (variable = 'PRATE') AS prate,
    max(value) FILTER (variable = 'APCP') AS apcp,
    max(value) FILTER (variable = 'PRMSL') AS prmsl,
    sqrt(u * u + v * v) AS wind,
    CASE WHEN wind = 0 THEN 0 ELSE (270 - degrees(atan2(v, u))) % 360 END AS wind_from
FROM {{forecast_cells}}
WHERE level_hpa = 0
GROUP BY model, cycle_ts, fhr, lat_idx, lon_idx, valid_ts, lat, lon
