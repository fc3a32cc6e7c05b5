SELECT source, count(*) AS n_events, avg(download_seconds) AS download_seconds,
    avg(process_seconds) AS process_seconds, avg(upload_seconds) AS upload_seconds
FROM (SELECT DISTINCT * FROM ingest_events)
GROUP BY source
