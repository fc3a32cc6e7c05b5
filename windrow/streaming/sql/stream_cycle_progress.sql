SELECT bucket, source, data_ts AS cycle_ts, count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    n_files = if(source = 'gfs', 385, 19) AS is_complete,
    CASE WHEN is_complete THEN max(modified_at) END AS completed_at
FROM {{well_formed_files}}
WHERE fhr <= if(source = 'gfs', 384, 18)
GROUP BY bucket, source, data_ts
