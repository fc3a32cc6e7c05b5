SELECT file_name, lines.* EXCLUDE (file_name, fetched_at)
FROM {{accepted_lines}} AS lines
WHERE file_id IN (SELECT last(file_id ORDER BY fetched_at, file_id) FROM station_files GROUP BY file_name)
