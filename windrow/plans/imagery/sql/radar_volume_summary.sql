WITH rays AS (SELECT *, list_filter(gates, lambda gate: isfinite(gate)) AS usable FROM {{ray_moments}})
SELECT *, sum(n_values) OVER (PARTITION BY station, scan_ts) > 0 AS processed
FROM (
    SELECT station, scan_ts, moment, long_name, unit, count(gates) AS n_rays,
        coalesce(sum(len(usable)), 0)::BIGINT AS n_values,
        min(list_min(usable))::DOUBLE AS min_value, max(list_max(usable))::DOUBLE AS max_value
    FROM rays
    GROUP BY ALL
)
