WITH gauges AS {{gauge_values}}, resources (resource, part, whole) AS (
    VALUES ('memory', 'node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes'),
        ('disk', 'node_filesystem_avail_bytes', 'node_filesystem_size_bytes'),
        ('redis', 'redis_memory_used_bytes', 'redis_memory_max_bytes')
)
SELECT resource, job, instance, labels, tick_ts, if(resource = 'redis', p.value, w.value - p.value) AS used_bytes,
    w.value AS total_bytes, 100 * used_bytes / nullif(total_bytes, 0) AS used_percent
FROM (FROM gauges JOIN resources ON metric = part) AS p
JOIN (FROM gauges JOIN resources ON metric = whole) AS w USING (resource, job, instance, labels, tick_ts)
