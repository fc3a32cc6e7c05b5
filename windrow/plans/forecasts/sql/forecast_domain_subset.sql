WITH domains (domain, west, east, south, north) AS (
    VALUES ('CONUS', -130, -60, 20, 55), ('AK', -180, -130, 50, 72), ('HI', -165, -150, 18, 25)
)
SELECT domain, cycle_ts, fhr, variable, level_hpa, lat_idx, lon_idx, lat, lon, value
FROM {{forecast_cells}}
JOIN domains ON lon BETWEEN west AND east AND lat BETWEEN south AND north
WHERE model = 'gfs' AND variable IN ('TMP', 'UGRD', 'VGRD', 'PRATE', 'APCP')
    AND level_hpa IN (0, 1000, 925, 850, 700, 500, 300, 250, 200, 100, 50, 10)
