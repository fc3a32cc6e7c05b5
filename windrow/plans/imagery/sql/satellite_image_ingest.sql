SELECT path, variable, y // 500 AS chunk_y, x // 500 AS chunk_x, satellite, band, scan_ts,
    'goes/' || satellite || strftime(scan_ts, '/%Y/%m/%d/CONUS/') AS store_path,
    count(*) AS n_pixels, count(*) FILTER (value IS NULL) AS n_missing,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM {{image_pixels}}
GROUP BY ALL
