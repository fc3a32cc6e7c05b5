WITH records AS (
    SELECT model || strftime(cycle_ts, '/%Y/%m/%d/%Hz.zarr') AS store_path, cycle_ts AS ts, fhr::VARCHAR AS file
    FROM (SELECT DISTINCT * FROM forecast_blocks)
    UNION ALL BY NAME
    SELECT strptime(regexp_extract(path, '_s(\d{13})', 1), '%Y%j%H%M%S') AS ts, path AS file,
        'goes/' || regexp_extract(path, '_G(\d\d)_s', 1) || strftime(ts, '/%Y/%m/%d/CONUS/') AS store_path
    FROM (SELECT DISTINCT * FROM satellite_tiles)
    UNION ALL BY NAME
    SELECT strftime(scan_ts, 'nexrad/%Y/%m/%d/') || station || '/' AS store_path, scan_ts AS ts, ts::VARCHAR AS file
    FROM (SELECT DISTINCT * FROM radar_rays)
    UNION ALL BY NAME
    SELECT strftime(fetched_at, 'asos/%Y/%m/%d/hourly.zarr') AS store_path, fetched_at AS ts, file_name AS file
    FROM station_files
)
SELECT store_path, split_part(store_path, '/', 1) AS source, count(*) AS n_records, count(DISTINCT file) AS n_files,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM records
GROUP BY ALL
