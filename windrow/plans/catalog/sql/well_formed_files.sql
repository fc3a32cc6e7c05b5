-- The distinct well-formed files. A path is well-formed if spelling out what was read from it gives it back.
WITH listed AS (
    SELECT DISTINCT *, string_split(path, '/') AS part FROM file_listing
), forecasts AS (
    SELECT *, '' AS feed, try_strptime(part[2] || part[3], '%Y%m%d%H') AS data_ts,
        try_cast(regexp_extract(path, 'f(\d{2,3})(\.grib2)?$', 1) AS INT) AS fhr
    FROM listed
    WHERE path = strftime(data_ts, 'gfs/%Y%m%d/%H/gfs.t%Hz.pgrb2.0p25.f') || printf('%03d', fhr)
        OR path = strftime(data_ts, 'hrrr/%Y%m%d/%H/hrrr.t%Hz.wrfsfcf') || printf('%02d.grib2', fhr) AND fhr < 100
), scans AS (
    SELECT *, regexp_extract(
        path, '-M6(C\d\d)?_G(\d\d)_s(\d{13})\d_e(\d{13})\d_c(\d{13})\d\.nc$', ['band', 'satellite', 's', 'e', 'c']
    ) AS name
    FROM listed
), images AS (
    SELECT * EXCLUDE (name), name.satellite AS feed, try_strptime(name.s, '%Y%j%H%M%S') AS data_ts,
        part[2] AS product, coalesce(try_cast(name.band[2:] AS INT), 0) AS band,
        try_strptime(name.e, '%Y%j%H%M%S') AS scan_end_ts
    FROM scans
    WHERE regexp_full_match(product, '[A-Za-z0-9-]+')
        AND path[:-56] = 'goes/' || product || strftime(data_ts, '/%Y/%j/%H/OR_') || product || '-M6' || name.band
        AND list_transform([name.s, name.e, name.c], lambda t: strftime(try_strptime(t, '%Y%j%H%M%S'), '%Y%j%H%M%S'))
            = [name.s, name.e, name.c]
), volumes AS (
    SELECT *, part[5] AS feed, try_strptime(path[-19:-5], '%Y%m%d_%H%M%S') AS data_ts, path[-3:] AS version
    FROM listed
    WHERE regexp_full_match(feed, '[A-Z0-9]+') AND version IN ('V06', 'V03')
        AND path = strftime(data_ts, 'nexrad/%Y/%m/%d/') || feed || '/' || feed
            || strftime(data_ts, '%Y%m%d_%H%M%S_') || version
), reports AS (
    SELECT *, part[2] AS feed, try_strptime(path[-21:-14], '%Y%m%d') AS data_ts
    FROM listed
    WHERE regexp_full_match(feed, '[A-Z0-9]+')
        AND path = 'asos/' || feed || '/' || feed || strftime(data_ts, '_%Y%m%d')
            || strftime(try_strptime(path[-12:-5], '%Y%m%d'), '_%Y%m%d.csv')
)
SELECT * EXCLUDE (part), part[1] AS source
FROM (FROM forecasts UNION ALL BY NAME FROM images UNION ALL BY NAME FROM volumes UNION ALL BY NAME FROM reports)
