WITH allowed (source, minutes) AS (
    VALUES ('gfs', 720), ('hrrr', 120), ('goes', 10), ('nexrad', 10), ('asos', 120)
)
SELECT source, ts AS last_success, ts + to_minutes(minutes) AS missing_since,
    lead(ts) OVER (PARTITION BY source ORDER BY ts) AS recovered_at
FROM (SELECT DISTINCT source, ts FROM ingest_events WHERE success) JOIN allowed USING (source)
QUALIFY coalesce(recovered_at, (SELECT max(ts) FROM ingest_events)) > missing_since
