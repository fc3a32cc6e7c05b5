WITH ground AS (
    SELECT DISTINCT * FROM terrain_cells WHERE isfinite(elev)
), winds AS (
    SELECT lat_idx, lon_idx, valid_ts, u, v, wind * 1.94384::DOUBLE AS knots
    FROM {{surface_fields}}
    WHERE model = 'gfs' AND wind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat_idx, lon_idx, valid_ts ORDER BY cycle_ts DESC) = 1
), lifted AS (
    SELECT z.row_idx, z.col_idx, valid_ts, knots, (u * (e.elev - w.elev) + v * (n.elev - s.elev)) / 60 + 0 AS lift,
        z.elev > greatest(n.elev, s.elev) OR z.elev > greatest(w.elev, e.elev) AS is_ridge
    FROM ground AS z
    JOIN ground AS n ON n.row_idx = z.row_idx - 1 AND n.col_idx = z.col_idx
    JOIN ground AS s ON s.row_idx = z.row_idx + 1 AND s.col_idx = z.col_idx
    JOIN ground AS w ON w.row_idx = z.row_idx AND w.col_idx = z.col_idx - 1
    JOIN ground AS e ON e.row_idx = z.row_idx AND e.col_idx = z.col_idx + 1
    JOIN winds ON lat_idx = floor((z.row_idx + 450) / 900) AND lon_idx = (floor((z.col_idx + 450) / 900) % 1440 + 1440) % 1440
)
SELECT row_idx, col_idx, max(lift) AS max_lift, first(valid_ts ORDER BY lift DESC, valid_ts) AS lift_ts,
    max(knots) AS max_wind_kt, is_ridge, min(valid_ts) FILTER (is_ridge AND knots > 50) AS alert_ts
FROM lifted
GROUP BY ALL
