WITH RECURSIVE gates AS (
    SELECT date_trunc('hour', scan_ts) AS hour_ts, floor((90 - lat) * 8 + 0.5)::INT AS y,
        (floor(lon * 8 + 0.5)::INT + 2880) % 2880 AS x, y * 2880 + x AS cell, station, value
    FROM {{radar_gates}}
    WHERE moment = 'reflectivity' AND value >= 40
), cells AS (
    SELECT DISTINCT hour_ts, y, x, cell FROM gates
), touching AS (
    SELECT hour_ts, a.cell, b.cell AS other
    FROM cells AS a JOIN cells AS b USING (hour_ts)
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 2879)
), reached AS (
    SELECT hour_ts, cell AS origin, cell FROM touching GROUP BY ALL HAVING cell = min(other)
    UNION
    SELECT hour_ts, origin, other FROM reached JOIN touching USING (hour_ts, cell)
), storms AS (
    SELECT hour_ts, cell, min(origin) AS origin FROM reached GROUP BY ALL
)
SELECT hour_ts, floor(origin / 2880)::INT AS lat_idx, (origin % 2880 + 2880) % 2880 AS lon_idx,
    count(DISTINCT cell) AS n_cells, max(value) AS max_dbz, count(DISTINCT station) AS n_radars
FROM gates JOIN storms USING (hour_ts, cell)
GROUP BY ALL
