WITH newest AS (
    SELECT *, cycle_ts + to_hours(fhr) AS valid_ts
    FROM {{usable_members}}
    WHERE n > 0
    QUALIFY row_number() OVER (PARTITION BY station, variable, valid_ts ORDER BY cycle_ts DESC) = 1
)
SELECT request_id, station, valid_ts, newest.variable, cycle_ts, n AS n_members,
    len(list_filter(usable, lambda m: m > watch.threshold)) / n AS probability
FROM service_requests AS watch
JOIN newest ON newest.variable = watch.variable AND list_contains(feeds, station) AND valid_ts >= ts
WHERE kind = 'watch' AND isfinite(watch.threshold) AND probability > 0
