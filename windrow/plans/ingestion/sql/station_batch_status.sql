WITH mentions AS (
    SELECT request_id, bucket, source, ts::DATE AS day, if(typed[1] IN ('K', 'P'), typed, 'K' || typed) AS feed,
        count(*) AS n_mentions
    FROM (SELECT *, upper(unnest(feeds)) AS typed FROM service_requests)
    WHERE kind = 'ingest' AND source IN ('asos', 'nexrad') AND typed != ''
    GROUP BY ALL
)
SELECT request_id, feed AS station, source, n_mentions, count(path) AS n_files, max(path) AS path,
    if(count(path) > 0, 'ok', 'failed') AS status
FROM mentions
LEFT JOIN (SELECT *, data_ts::DATE AS day FROM {{well_formed_files}}) USING (bucket, source, feed, day)
GROUP BY ALL
