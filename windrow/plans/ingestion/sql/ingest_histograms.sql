WITH measured AS (
    SELECT source, unnest([
        {histogram: 'task_duration', value: latency_seconds, bounds: [1, 5, 10, 30, 60, 120, 300, 600, 1800]},
        {histogram: 'download_duration', value: download_seconds, bounds: [1, 5, 10, 30, 60, 120, 300, 600]},
        {histogram: 'processing_duration', value: process_seconds, bounds: [1, 5, 10, 30, 60, 120, 300, 600]},
        {histogram: 'download_size', value: size_bytes, bounds: [1e6, 1e7, 1e8, 5e8, 1e9, 5e9, 1e10]}
    ], max_depth := 2)
    FROM (SELECT DISTINCT * FROM ingest_events)
)
SELECT source, histogram, coalesce(bound::BIGINT::VARCHAR, '+Inf') AS le,
    count(*) FILTER (bound IS NULL OR value <= bound) AS bucket_count, count(*) AS total_count, sum(value) AS total_sum
FROM (SELECT *, unnest(list_append(bounds, NULL)) AS bound FROM measured)
WHERE value IS NOT NULL
GROUP BY ALL
