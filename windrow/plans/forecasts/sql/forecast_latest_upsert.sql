SELECT model, variable, valid_ts, lat_idx, lon_idx, cycle_ts, fhr, value
FROM {{forecast_cells}}
WHERE level_hpa = 0 AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model, variable, valid_ts, lat_idx, lon_idx ORDER BY cycle_ts DESC) = 1
