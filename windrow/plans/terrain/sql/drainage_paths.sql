-- Every cell on the way down from every cell, the starting cell included.
WITH RECURSIVE directions AS MATERIALIZED {{terrain_flow_direction}}, paths AS (
    SELECT row_idx AS from_row, col_idx AS from_col, row_idx, col_idx, 0::BIGINT AS steps FROM directions
    UNION ALL
    SELECT from_row, from_col, to_row_idx, to_col_idx, steps + 1
    FROM paths JOIN directions USING (row_idx, col_idx)
    WHERE to_row_idx IS NOT NULL
)
SELECT * FROM paths
