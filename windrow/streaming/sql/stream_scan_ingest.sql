SELECT 'goes' AS source, regexp_extract(path, '_G(\d\d)_s', 1) AS feed,
    strptime(regexp_extract(path, '_s(\d{13})', 1), '%Y%j%H%M%S') AS scan_ts, path,
    'goes/' || feed || strftime(scan_ts, '/%Y/%m/%d/CONUS/') AS store_path, n_records, coalesce(n_pixels, 0) AS n_values
FROM (SELECT path, count(DISTINCT (y0, x0)) AS n_records FROM satellite_tiles GROUP BY path)
LEFT JOIN (SELECT path, count(value) AS n_pixels FROM {{image_pixels}} GROUP BY path) USING (path)
UNION ALL
SELECT 'nexrad', station, scan_ts, '', strftime(scan_ts, 'nexrad/%Y/%m/%d/') || station || '/', count(DISTINCT ray_no),
    coalesce(sum(len(list_filter(gates, lambda gate: isfinite(gate)))), 0)::BIGINT
FROM {{ray_moments}}
GROUP BY station, scan_ts
