SELECT level::INT AS level, floor(row_idx / 2 ^ level)::BIGINT AS pixel_row, floor(col_idx / 2 ^ level)::BIGINT AS pixel_col,
    floor(pixel_row / 256)::BIGINT AS tile_row, floor(pixel_col / 256)::BIGINT AS tile_col,
    count(*) AS n_cells, min(elev) AS min_elev, max(elev) AS max_elev, avg(elev) AS mean_elev,
    greatest(max(elev) - avg(elev), avg(elev) - min(elev)) AS max_error
FROM (SELECT DISTINCT * FROM terrain_cells WHERE isfinite(elev)), range(14) AS levels (level)
GROUP BY ALL
