WITH requests AS (
    SELECT *, coalesce(nullif(feeds[1], ''), CASE source WHEN 'goes' THEN '16' WHEN 'nexrad' THEN 'KTLX' END) AS x,
        if(upper(x)[1] IN ('K', 'P'), upper(x), 'K' || upper(x)) AS station
    FROM service_requests
    WHERE kind = 'ingest'
), found AS (
    SELECT request_id, count(*) AS n
    FROM requests JOIN {{well_formed_files}} USING (bucket, source)
    WHERE data_ts::DATE = ts::DATE AND CASE
        WHEN source IN ('nexrad', 'asos') THEN feed = station
        ELSE hour(data_ts) = hour(ts) AND (source != 'goes' OR feed = x)
    END
    GROUP BY ALL
)
SELECT request_id, source,
    CASE
        WHEN source IN ('gfs', 'hrrr') THEN source || strftime(ts, '/%Y/%m/%d/%Hz.zarr')
        WHEN source = 'goes' THEN 'goes/' || x || strftime(ts, '/%Y/%m/%d/CONUS/')
        WHEN source = 'nexrad' THEN strftime(ts, 'nexrad/%Y/%m/%d/') || x || '/'
        WHEN source = 'asos' THEN strftime(ts, 'asos/%Y/%m/%d/hourly.zarr')
        ELSE ''
    END AS store_path,
    coalesce(n, 0) AS n_files, n_files > 0 AS success,
    CASE
        WHEN store_path = '' THEN 'Unknown source: ' || coalesce(source, 'None')
        WHEN n_files = 0 THEN 'No files downloaded'
    END AS error
FROM requests LEFT JOIN found USING (request_id)
