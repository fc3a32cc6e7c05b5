WITH gates AS (
    SELECT *, unnest(reflectivity)::DOUBLE AS dbz,
        first_gate_m + (generate_subscripts(reflectivity, 1) - 1) * gate_spacing_m AS r
    FROM radar_rays
), placed AS (
    SELECT *, site_lat + r * cos(radians(azimuth_deg)) / 111195 AS lat,
        site_lon + r * sin(radians(azimuth_deg)) / (111195 * cos(radians(site_lat))) AS lon
    FROM gates
), echoes AS (
    SELECT station AS radar, scan_ts, floor((90 - lat) * 4 + 0.5) AS y, (floor(lon * 4 + 0.5) % 1440 + 1440) % 1440 AS x,
        max(dbz) FILTER (isfinite(dbz)) AS strongest
    FROM placed
    GROUP BY ALL
), checked AS (
    SELECT report_id, station, valid_ts, count(radar) AS n_volumes, max(strongest) AS max_dbz,
        CASE WHEN isfinite(precipitation) AND precipitation >= 0 THEN precipitation * 25.4 END AS gauge_mm
    FROM (SELECT DISTINCT * FROM station_obs) LEFT JOIN echoes
        ON y = floor((90 - lat) * 4 + 0.5) AND x = (floor(lon * 4 + 0.5) + 1440) % 1440
        AND scan_ts > valid_ts - INTERVAL 1 HOUR AND scan_ts <= valid_ts
    GROUP BY ALL
)
SELECT *, CASE
    WHEN n_volumes = 0 THEN 'uncovered'
    WHEN gauge_mm IS NULL THEN 'no_reading'
    WHEN max_dbz >= 20 AND gauge_mm = 0 THEN 'radar_only'
    WHEN coalesce(max_dbz < 20, true) AND gauge_mm > 0 THEN 'gauge_only'
    ELSE 'agree'
END AS outcome
FROM checked
