WITH cells AS (
    SELECT DISTINCT * FROM terrain_cells WHERE isfinite(elev)
), looks AS (
    SELECT *, row_idx + down * step AS seen_row, col_idx + across * step AS seen_col
    FROM cells, range(-1, 2) AS i(down), range(-1, 2) AS j(across), range(1, 11) AS k(step)
    WHERE down != 0 OR across != 0
), horizons AS (
    SELECT l.row_idx, l.col_idx, down, across,
        greatest(0, max(atan((o.elev - l.elev) / (30 * step * sqrt(down ** 2 + across ** 2))))) AS angle
    FROM looks AS l LEFT JOIN cells AS o ON o.row_idx = seen_row AND o.col_idx = seen_col
    GROUP BY ALL
)
SELECT row_idx, col_idx, degrees(max(angle)) AS horizon_deg, 1 - avg(sin(angle)) AS sky_view
FROM horizons
GROUP BY ALL
