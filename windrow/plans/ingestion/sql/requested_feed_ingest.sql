WITH asked AS (
    SELECT request_id, source, ts,
        coalesce(nullif(feeds[1], ''), CASE source WHEN 'goes' THEN '16' WHEN 'nexrad' THEN 'KTLX' END) AS typed,
        CASE WHEN upper(typed)[1] IN ('K', 'P') THEN '' ELSE 'K' END || upper(typed) AS site
    FROM service_requests
    WHERE kind = 'ingest'
), selected AS (
    SELECT request_id, source, '' AS feed, cycle_ts AS data_ts,
        concat_ws('/', fhr, variable, level_hpa, lat_idx0, lon_idx0) AS record
    FROM asked JOIN forecast_blocks ON source = model AND date_trunc('hour', ts) = date_trunc('hour', cycle_ts)
    WHERE fhr BETWEEN 0 AND 6 OR fhr IN (12, 18)
        OR model = 'gfs' AND (fhr IN (30, 36, 42, 60) OR fhr BETWEEN 24 AND 384 AND fhr % 24 = 0)
    UNION ALL
    SELECT request_id, source, typed, scan_ts, concat_ws('/', path, y0, x0)
    FROM asked
    JOIN (SELECT *, strptime(regexp_extract(path, '_s(\d{13})', 1), '%Y%j%H%M%S') AS scan_ts FROM satellite_tiles)
        ON typed = regexp_extract(path, '_G(\d\d)_s', 1) AND date_trunc('hour', ts) = date_trunc('hour', scan_ts)
    WHERE source = 'goes'
    UNION ALL
    SELECT request_id, source, site, scan_ts, ray_no::VARCHAR
    FROM asked JOIN radar_rays ON source = 'nexrad' AND site = station AND ts::DATE = scan_ts::DATE
    UNION ALL
    SELECT request_id, source, site, ts::DATE::TIMESTAMP, file_id::VARCHAR
    FROM asked JOIN station_files ON source = 'asos' AND starts_with(file_name, site || strftime(ts, '_%Y%m%d_'))
)
SELECT source, feed, data_ts, count(DISTINCT record) AS n_records, count(DISTINCT request_id) AS n_requests
FROM selected
GROUP BY ALL
