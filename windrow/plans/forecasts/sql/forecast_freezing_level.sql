WITH levels AS (
    SELECT model, cycle_ts, fhr, lat_idx, lon_idx, valid_ts, level_hpa,
        max(value) FILTER (variable = 'TMP') AS tmp, max(value) FILTER (variable = 'HGT') AS hgt
    FROM {{forecast_cells}}
    WHERE level_hpa > 0
    GROUP BY ALL
), crossings AS (
    SELECT *, lag(hgt) OVER up + (hgt - lag(hgt) OVER up) * (273.15::DOUBLE - lag(tmp) OVER up) / (tmp - lag(tmp) OVER up) AS height
    FROM levels
    WHERE tmp IS NOT NULL AND hgt IS NOT NULL
    WINDOW up AS (PARTITION BY model, cycle_ts, fhr, lat_idx, lon_idx ORDER BY level_hpa DESC)
)
SELECT model, cycle_ts, fhr, lat_idx, lon_idx, valid_ts, count(*) AS n_levels,
    CASE WHEN min(tmp) > 273.15 THEN 'above' WHEN arg_max(tmp, level_hpa) <= 273.15 THEN 'below' ELSE 'found' END AS status,
    arg_max_null(height, level_hpa) FILTER (tmp <= 273.15) AS height_m
FROM crossings
GROUP BY ALL
