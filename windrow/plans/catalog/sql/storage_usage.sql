SELECT *, (sum(used_bytes) OVER (PARTITION BY bucket, storage_type))::BIGINT AS total_bytes,
    storage_type = 'local_tmp' AND total_bytes > 107374182400 AS over_limit
FROM (
    SELECT bucket, storage_type,
        coalesce(nullif(regexp_extract(path, '^(gfs|hrrr|goes|nexrad|asos)/', 1), ''), 'other') AS source,
        count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS used_bytes
    FROM (SELECT DISTINCT * FROM file_listing)
    GROUP BY ALL
)
