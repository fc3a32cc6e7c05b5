WITH finite AS (SELECT * FROM metric_samples WHERE isfinite(value))
SELECT metric, job, instance, labels, max(ts) AS ts, arg_max(value, ts) AS value,
    max(ts) + INTERVAL 5 MINUTES <= (SELECT max(ts) FROM finite) AS is_stale
FROM finite
WHERE NOT regexp_matches(metric, '_(total|sum|count)$')
GROUP BY metric, job, instance, labels
