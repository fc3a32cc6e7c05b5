WITH wanted AS (
    SELECT *, CASE source
        WHEN 'hrrr' THEN date_trunc('hour', ts)
        ELSE date_trunc('day', ts) + to_hours(least((hour(ts) + 1) // 6 * 6, 18))
    END AS data_ts
    FROM service_requests
    WHERE kind = 'ingest' AND source IN ('gfs', 'hrrr')
)
SELECT request_id, source, data_ts AS cycle_ts, path IS NOT NULL AS is_available, CASE source
    WHEN 'hrrr' THEN date_trunc('hour', ts) + INTERVAL '1 hour 45 minutes'
    ELSE time_bucket(INTERVAL 6 HOURS, ts) + INTERVAL '10 hours 30 minutes'
END AS next_available_ts
FROM wanted LEFT JOIN (FROM {{well_formed_files}} WHERE fhr = 0) USING (bucket, source, data_ts)
