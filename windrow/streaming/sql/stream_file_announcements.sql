WITH RECURSIVE announced AS (
    SELECT file_name, min(fetched_at) AS fetched_at FROM station_files GROUP BY file_name
    UNION ALL
    SELECT file_name, min(later.fetched_at)
    FROM announced JOIN station_files AS later USING (file_name)
    WHERE later.fetched_at > announced.fetched_at + INTERVAL 24 HOURS
    GROUP BY file_name
)
SELECT min(file_id) AS file_id, file_name, fetched_at, arg_min(strlen(content), file_id) AS size_bytes
FROM announced JOIN station_files USING (file_name, fetched_at)
GROUP BY file_name, fetched_at
