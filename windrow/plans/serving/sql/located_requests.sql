-- The valid forecast requests with their nearest cell and the newest started cycle that covers it.
WITH points AS (
    SELECT request_id, ts, floor((90 - coordinates[1]) * 4 + 0.5)::INT AS lat_idx,
        (floor(coordinates[2] * 4 + 0.5)::INT + 1440) % 1440 AS lon_idx
    FROM {{request_validation}} JOIN service_requests USING (request_id, kind)
    WHERE kind = 'forecast' AND outcome = 'ok'
), covered AS (
    SELECT DISTINCT model, cycle_ts, lat_idx, lon_idx FROM {{surface_fields}} WHERE model = 'gfs'
)
SELECT request_id, ts, model, lat_idx, lon_idx, max(cycle_ts) AS cycle_ts
FROM points JOIN covered USING (lat_idx, lon_idx)
WHERE covered.cycle_ts <= ts
GROUP BY ALL
