SELECT bucket, feed AS satellite, product, band, date_trunc('hour', data_ts) AS hour_ts, path, data_ts AS scan_ts,
    max(scan_end_ts) OVER (PARTITION BY bucket, feed, product) AS latest_scan_ts,
    CASE regexp_extract(product, '(C|F|M1|M2)$')
        WHEN 'C' THEN 'CONUS' WHEN 'F' THEN 'FullDisk' WHEN 'M1' THEN 'Mesoscale-1' WHEN 'M2' THEN 'Mesoscale-2'
    END AS domain,
    CASE
        WHEN band <= 2 THEN 'visible' WHEN band <= 6 THEN 'near_ir' WHEN band = 7 THEN 'shortwave_ir'
        WHEN band <= 10 THEN 'water_vapor' ELSE 'longwave_ir'
    END || '_' || string_split('0.47 0.64 0.86 1.37 1.6 2.2 3.9 6.2 6.9 7.3 8.4 9.6 10.3 11.2 12.3 13.3', ' ')[band]
        || 'um' AS band_name
FROM {{well_formed_files}}
WHERE band BETWEEN 1 AND 16
QUALIFY path = max(path) OVER (PARTITION BY bucket, feed, product, band, hour_ts)
