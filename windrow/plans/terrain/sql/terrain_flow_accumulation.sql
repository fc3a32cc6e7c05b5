WITH walked AS MATERIALIZED {{drainage_paths}}
SELECT *
FROM (SELECT row_idx, col_idx, count(*) AS accumulation FROM walked GROUP BY ALL)
JOIN (
    SELECT from_row AS row_idx, from_col AS col_idx, arg_max(walked.row_idx, steps) AS sink_row_idx,
        arg_max(walked.col_idx, steps) AS sink_col_idx, max(steps) AS n_steps
    FROM walked
    GROUP BY from_row, from_col
) USING (row_idx, col_idx)
