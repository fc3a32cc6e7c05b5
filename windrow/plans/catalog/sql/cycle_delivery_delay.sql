SELECT bucket, source, data_ts AS cycle_ts, expected_ts, count(*) AS n_files, count(*) FILTER (delay > 0) AS n_late,
    median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT *, data_ts + to_minutes(if(source = 'gfs', 270, 45)) AS expected_ts,
        epoch(modified_at - expected_ts) AS delay
    FROM {{well_formed_files}}
    WHERE source IN ('gfs', 'hrrr')
)
GROUP BY ALL
