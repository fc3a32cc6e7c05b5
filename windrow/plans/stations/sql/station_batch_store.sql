WITH chosen AS (
    SELECT fetched_at::DATE AS batch_date, file_id,
        CASE WHEN contains(file_name, '_') THEN split_part(file_name, '_', 1) ELSE 'UNKNOWN' END AS station
    FROM station_files
    QUALIFY row_number() OVER (PARTITION BY batch_date, station ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT batch_date, chosen.station, file_id, count(valid_ts) AS n_observations,
    min(valid_ts) AS start_time, max(valid_ts) AS end_time, count(valid_ts) = 0 AS is_empty,
    count(*) OVER (PARTITION BY batch_date) AS n_stations
FROM chosen LEFT JOIN {{accepted_lines}} USING (file_id)
GROUP BY batch_date, chosen.station, file_id
