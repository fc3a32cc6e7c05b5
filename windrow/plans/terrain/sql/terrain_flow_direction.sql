WITH cells AS (
    SELECT DISTINCT * FROM terrain_cells WHERE isfinite(elev)
), steepest AS (
    SELECT c.row_idx, c.col_idx, o.row_idx AS to_row_idx, o.col_idx AS to_col_idx,
        (c.elev - o.elev) / (30 * sqrt(down ** 2 + across ** 2)) AS gradient
    FROM cells AS c, range(-1, 2) AS i(down), range(-1, 2) AS j(across), cells AS o
    WHERE o.row_idx = c.row_idx + down AND o.col_idx = c.col_idx + across AND o.elev < c.elev
    QUALIFY row_number() OVER (PARTITION BY c.row_idx, c.col_idx ORDER BY gradient DESC, o.row_idx, o.col_idx) = 1
)
SELECT row_idx, col_idx, to_row_idx, to_col_idx, coalesce(gradient, 0) AS gradient
FROM cells LEFT JOIN steepest USING (row_idx, col_idx)
