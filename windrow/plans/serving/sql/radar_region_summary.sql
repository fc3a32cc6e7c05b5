WITH boxes AS (
    SELECT request_id, ts, coordinates AS box
    FROM {{request_validation}} JOIN service_requests USING (request_id, kind)
    WHERE kind = 'radar' AND outcome = 'ok'
), newest AS (
    SELECT request_id, box, station, max(scan_ts) AS scan_ts
    FROM boxes JOIN (SELECT DISTINCT station, scan_ts FROM radar_rays) ON scan_ts <= ts
    GROUP BY ALL
), inside AS (
    SELECT request_id, station, scan_ts, value
    FROM newest JOIN {{radar_gates}} USING (station, scan_ts)
    WHERE moment = 'reflectivity' AND lon BETWEEN box[1] AND box[3] AND lat BETWEEN box[2] AND box[4]
)
SELECT request_id, count(DISTINCT station) AS n_radars, count(value) AS n_gates, min(value) AS min_dbz,
    max(value) AS max_dbz, max(scan_ts) AS latest_scan, if(count(value) > 0, 'available', 'unavailable') AS status
FROM boxes LEFT JOIN inside USING (request_id)
GROUP BY request_id
