WITH sources (source, source_type) AS (
    VALUES ('gfs', 'nwp'), ('hrrr', 'nwp'), ('goes', 'satellite'), ('nexrad', 'radar'), ('asos', 'ground')
), newest AS (
    FROM {{well_formed_files}} QUALIFY data_ts = max(data_ts) OVER (PARTITION BY bucket, source)
)
SELECT bucket, source, source_type, data_ts AS latest_ts,
    CASE WHEN source_type = 'nwp' THEN strftime(data_ts, '%HZ') END AS cycle,
    count(path) AS files_processed, if(data_ts IS NULL, 'unavailable', 'available') AS status
FROM (FROM (SELECT DISTINCT bucket FROM file_listing), sources) LEFT JOIN newest USING (bucket, source)
GROUP BY ALL
