SELECT station, r.valid_ts, cycle_ts, fhr, (tmp - 273.15) * 9 / 5 + 32 AS forecast_f,
    CASE WHEN isfinite(temperature) THEN temperature END AS observed_f
FROM {{latest_reports}} AS r
LEFT JOIN (FROM {{surface_fields}} WHERE model = 'gfs' AND tmp IS NOT NULL) AS f
    ON lat_idx = floor((90 - r.lat) * 4 + 0.5) AND lon_idx = (floor(r.lon * 4 + 0.5) + 1440) % 1440
    AND cycle_ts <= r.valid_ts AND f.valid_ts BETWEEN r.valid_ts - INTERVAL 3 HOURS AND r.valid_ts
QUALIFY row_number() OVER (PARTITION BY station, r.valid_ts ORDER BY f.valid_ts DESC, cycle_ts DESC) = 1
