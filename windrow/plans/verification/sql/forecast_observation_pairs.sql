-- Each model's surface fields beside every station's observation at their valid time.
WITH fields AS {{surface_fields}}, observed AS (
    SELECT o.* EXCLUDE (valid_ts), t.valid_ts
    FROM (SELECT DISTINCT valid_ts FROM fields) AS t
    JOIN station_obs AS o ON o.valid_ts > t.valid_ts - INTERVAL 1 HOUR AND o.valid_ts <= t.valid_ts
    QUALIFY row_number() OVER (PARTITION BY station, t.valid_ts ORDER BY o.valid_ts DESC, report_id DESC) = 1
), placed AS (
    SELECT * EXCLUDE (lat, lon), floor((90 - lat) * n + 0.5)::INT AS lat_idx,
        (floor(lon * n + 0.5)::INT + 360 * n) % (360 * n) AS lon_idx
    FROM observed, (VALUES ('gfs', 4), ('hrrr', 8)) AS grids(model, n)
)
SELECT * FROM placed JOIN fields USING (model, lat_idx, lon_idx, valid_ts)
