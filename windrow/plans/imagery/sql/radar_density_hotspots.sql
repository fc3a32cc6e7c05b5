WITH RECURSIVE gates AS (
    SELECT *, unnest(reflectivity) AS dbz, (generate_subscripts(reflectivity, 1) - 1)::INT AS gate_no
    FROM (SELECT DISTINCT * FROM radar_rays)
), points AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY station, scan_ts, ray_no, gate_no) AS id, station, scan_ts, ray_no, gate_no,
        time_bucket(INTERVAL 30 MINUTES, scan_ts) AS slot_ts, first_gate_m + gate_no::BIGINT * gate_spacing_m AS r,
        radians(site_lat + r * cos(radians(azimuth_deg)) / 111195) AS lat,
        radians(site_lon + r * sin(radians(azimuth_deg)) / (111195 * cos(radians(site_lat)))) AS lon
    FROM gates
    WHERE isfinite(dbz) AND dbz >= 40
), pairs AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM points AS a JOIN points AS b USING (slot_ts)
    WHERE sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2 <= sin(4 / 6371) ** 2
), counted AS MATERIALIZED (
    SELECT id, count(*) AS n_neighbours, count(*) >= 5 AS is_core FROM pairs GROUP BY id
), links AS MATERIALIZED (
    SELECT pairs.* FROM pairs JOIN counted AS a ON a.id = pairs.id JOIN counted AS b ON b.id = other
    WHERE a.is_core AND b.is_core
), reached AS (
    SELECT id AS origin, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
), clustered AS (
    SELECT other AS id, min(origin) AS origin FROM reached JOIN pairs USING (id) GROUP BY other
)
SELECT p.station, p.scan_ts, p.ray_no, p.gate_no, p.slot_ts, n_neighbours,
    CASE WHEN is_core THEN 'core' WHEN origin IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    c.station AS cluster_station, c.scan_ts AS cluster_scan_ts, c.ray_no AS cluster_ray_no, c.gate_no AS cluster_gate_no
FROM points AS p JOIN counted USING (id) LEFT JOIN clustered USING (id) LEFT JOIN points AS c ON c.id = origin
