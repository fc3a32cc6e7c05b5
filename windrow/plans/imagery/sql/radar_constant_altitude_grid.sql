WITH numbered AS (
    SELECT *, unnest(range(1, greatest(len(reflectivity), len(velocity), len(spectrum_width)) + 1)) AS i
    FROM (SELECT DISTINCT * FROM radar_rays)
), gates AS (
    SELECT station, scan_ts, (first_gate_m + (i - 1) * gate_spacing_m)::DOUBLE AS r,
        r * sin(radians(azimuth_deg)) AS east, r * cos(radians(azimuth_deg)) AS north,
        r * sin(radians(elevation_deg)) + r * r / 17000000 AS height,
        CASE WHEN isfinite(reflectivity[i]) THEN reflectivity[i]::DOUBLE END AS z,
        CASE WHEN isfinite(velocity[i]) THEN velocity[i]::DOUBLE END AS v,
        CASE WHEN isfinite(spectrum_width[i]) THEN spectrum_width[i]::DOUBLE END AS s,
        (2 + abs(r) / 20000)::INT AS around
    FROM numbered
    WHERE coalesce(z, v, s) IS NOT NULL
), in_rows AS (
    SELECT *, (floor((north + 230000) / 460) + unnest(range(-around, around + 1)))::INT AS grid_row FROM gates
), in_cells AS (
    SELECT *, (floor((east + 230000) / 460) + unnest(range(-around, around + 1)))::INT AS grid_col FROM in_rows
), weighted AS (
    SELECT *, 460 * grid_row - 229770 AS y, 460 * grid_col - 229770 AS x,
        greatest(500, 0.0175 * sqrt(x ** 2 + y ** 2)) ** 2 AS r2,
        (east - x) ** 2 + (north - y) ** 2 + (height - 1000) ** 2 AS d2, (r2 - d2) / (r2 + d2) AS w
    FROM in_cells
    WHERE grid_row BETWEEN 0 AND 999 AND grid_col BETWEEN 0 AND 999
)
SELECT station, scan_ts, grid_row, grid_col,
    sum(w * z) / sum(w) FILTER (z IS NOT NULL) AS reflectivity,
    sum(w * v) / sum(w) FILTER (v IS NOT NULL) AS radial_velocity,
    sum(w * s) / sum(w) FILTER (s IS NOT NULL) AS spectrum_width,
    count(*) AS n_gates
FROM weighted
WHERE d2 < r2
GROUP BY ALL
