WITH cells AS (
    SELECT DISTINCT row_idx, col_idx, CASE WHEN isfinite(elev) THEN elev END AS elev FROM terrain_cells
), around AS (
    SELECT c.row_idx, c.col_idx, c.elev AS z, count(*) < 9 AS is_border, list(o.elev ORDER BY down, across) AS ring
    FROM cells AS c, range(-1, 2) AS i(down), range(-1, 2) AS j(across), cells AS o
    WHERE o.row_idx = c.row_idx + down AND o.col_idx = c.col_idx + across
    GROUP BY ALL
), named AS (
    SELECT *, ring[1] AS nw, ring[2] AS n, ring[3] AS ne, ring[4] AS w,
        ring[6] AS e, ring[7] AS sw, ring[8] AS s, ring[9] AS se
    FROM around
)
SELECT row_idx, col_idx,
    if(is_border, 0, degrees(atan(sqrt((e - w) ** 2 + (s - n) ** 2) / 60))) AS slope_deg,
    if(is_border OR (e = w AND n = s), 0, (degrees(atan2(e - w, n - s)) + 360) % 360) AS aspect_deg,
    if(is_border, 0, e - 2 * z + w) AS d2x,
    if(is_border, 0, s - 2 * z + n) AS d2y,
    if(is_border, 0, (se - sw - ne + nw) / 4) AS dxy
FROM named
