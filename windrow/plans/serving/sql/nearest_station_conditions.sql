WITH points AS (
    SELECT request_id, ts, coordinates[1] AS lat, coordinates[2] AS lon
    FROM {{request_validation}} JOIN service_requests USING (request_id, kind)
    WHERE kind = 'forecast' AND outcome = 'ok'
), sites AS (
    SELECT DISTINCT ON (station) station, lat, lon
    FROM station_obs
    WHERE isfinite(lat) AND isfinite(lon)
    ORDER BY valid_ts DESC, report_id DESC
), ranked AS (
    SELECT request_id, ts, station,
        2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - p.lat) / 2) ** 2
            + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2))) AS distance_km,
        (row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), station))::INT AS station_rank
    FROM points AS p, sites AS s
    QUALIFY station_rank <= 5
), reports AS (
    SELECT DISTINCT ON (station, valid_ts) * FROM station_obs ORDER BY report_id DESC
)
SELECT request_id, station_rank, ranked.station, distance_km, valid_ts,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
    CASE WHEN isfinite(wind_direction) THEN wind_direction END AS wind_direction
FROM ranked ASOF LEFT JOIN reports ON ranked.station = reports.station AND ts >= valid_ts
