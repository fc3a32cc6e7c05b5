WITH RECURSIVE rain AS (
    SELECT lat_idx, lon_idx, 3600 * max(prate) AS rain
    FROM {{surface_fields}}
    WHERE model = 'gfs' AND fhr BETWEEN 0 AND 24
    GROUP BY ALL
), channels AS MATERIALIZED (
    SELECT row_idx, col_idx, [row_idx, col_idx] AS cell, sum(rain) AS runoff
    FROM {{drainage_paths}}
    JOIN rain ON lat_idx = (from_row + 450) // 900 AND lon_idx = (from_col + 450) // 900 % 1440
    GROUP BY ALL
    HAVING runoff >= 500
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM channels AS a, range(-1, 2) AS i(down), range(-1, 2) AS j(across), channels AS b
    WHERE b.row_idx = a.row_idx + down AND b.col_idx = a.col_idx + across
), reached AS (
    SELECT cell AS origin, cell FROM touching GROUP BY ALL HAVING cell = min(other)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell)
)
SELECT origin[1] AS row_idx, origin[2] AS col_idx, count(*) AS n_cells, max(runoff) AS peak_runoff
FROM (SELECT cell, min(origin) AS origin FROM reached GROUP BY ALL) JOIN channels USING (cell)
GROUP BY origin
