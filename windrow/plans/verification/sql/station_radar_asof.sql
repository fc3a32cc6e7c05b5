SELECT r.station, valid_ts, v.station AS radar, scan_ts,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - site_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(lon - site_lon) / 2) ** 2
    ))) AS distance_km,
    epoch(valid_ts - scan_ts) AS age_seconds
FROM {{latest_reports}} AS r
JOIN (SELECT DISTINCT station, scan_ts, site_lat, site_lon FROM radar_rays) AS v
    ON scan_ts BETWEEN valid_ts - INTERVAL 30 MINUTES AND valid_ts
WHERE lat IS NOT NULL AND lon IS NOT NULL AND distance_km <= 230
QUALIFY scan_ts = max(scan_ts) OVER (PARTITION BY r.station, valid_ts, radar)
