WITH ground AS (
    SELECT *, floor((row_idx + 450) / 900)::INT AS lat_idx,
        (floor((col_idx + 450) / 900)::INT % 1440 + 1440) % 1440 AS lon_idx,
        avg(elev) OVER (PARTITION BY lat_idx, lon_idx) AS base
    FROM (SELECT DISTINCT * FROM terrain_cells WHERE isfinite(elev))
), freshest AS (
    SELECT lat_idx, lon_idx, valid_ts, arg_max(tmp, cycle_ts) AS kelvin, arg_max(prate, cycle_ts) AS rate
    FROM {{surface_fields}}
    WHERE model = 'gfs' AND tmp IS NOT NULL AND prate IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, rate * coalesce(epoch(lead(valid_ts) OVER later - valid_ts), 3600) AS amount
    FROM freshest
    WINDOW later AS (PARTITION BY lat_idx, lon_idx ORDER BY valid_ts)
), paired AS (
    SELECT *, kelvin - 273.15 - 0.0065 * (elev - base) AS celsius FROM ground JOIN steps USING (lat_idx, lon_idx)
)
SELECT row_idx, col_idx, min(celsius) AS min_temperature_c, sum(amount) AS precipitation_mm,
    coalesce(sum(amount) FILTER (celsius <= 0), 0) AS snow_mm,
    min(valid_ts) FILTER (celsius <= 0 AND amount > 0) AS first_snow_ts
FROM paired
GROUP BY ALL
