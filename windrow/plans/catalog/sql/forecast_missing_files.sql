WITH hours AS (
    SELECT bucket, source, unnest(generate_series(min(data_ts), max(data_ts), INTERVAL 1 HOUR)) AS cycle_ts
    FROM {{well_formed_files}}
    WHERE source IN ('gfs', 'hrrr')
    GROUP BY bucket, source
), due AS (
    SELECT *, unnest(range(if(source = 'gfs', 385, 19)))::INT AS fhr
    FROM hours
    WHERE source = 'hrrr' OR hour(cycle_ts) % 6 = 0
), expected AS (
    SELECT *, CASE source
        WHEN 'gfs' THEN strftime(cycle_ts, 'gfs/%Y%m%d/%H/gfs.t%Hz.pgrb2.0p25.f') || printf('%03d', fhr)
        ELSE strftime(cycle_ts, 'hrrr/%Y%m%d/%H/hrrr.t%Hz.wrfsfcf') || printf('%02d.grib2', fhr)
    END AS path
    FROM due
)
SELECT * FROM expected ANTI JOIN file_listing USING (bucket, path)
