SELECT if(grouping(e.source) = 1, 'all', 'source') AS scope, coalesce(e.source, '') AS source,
    count(*) AS total_ingestions, count(*) FILTER (success) AS total_successes,
    count(*) FILTER (NOT success) AS total_failures, coalesce(avg(success::INT), 0) AS success_rate,
    coalesce(avg(latency_seconds) FILTER (success), 0) AS avg_latency_seconds
FROM (SELECT DISTINCT * FROM ingest_events) AS e
GROUP BY ROLLUP (e.source)
