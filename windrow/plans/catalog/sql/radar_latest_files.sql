SELECT bucket, feed AS station, data_ts::DATE AS scan_date, max(path) AS path, arg_max(data_ts, path) AS scan_ts,
    arg_max_null(size_bytes, path) AS size_bytes, count(*) AS n_candidates
FROM {{well_formed_files}}
WHERE source = 'nexrad'
GROUP BY ALL
