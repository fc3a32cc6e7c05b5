-- Every cell of every distinct block, with its position and with NaN as null.
WITH entries AS (
    SELECT * EXCLUDE (cells), len(cells) AS n,
        unnest(flatten(cells)) AS entry, generate_subscripts(flatten(cells), 1) - 1 AS place
    FROM (SELECT DISTINCT * FROM forecast_blocks)
)
SELECT model, cycle_ts, fhr, variable, level_hpa, cycle_ts + to_hours(fhr) AS valid_ts,
    (lat_idx0 + place // n)::INT AS lat_idx, (lon_idx0 + place % n)::INT AS lon_idx,
    90 - lat_idx / n AS lat, (lon_idx / n + 180) % 360 - 180 AS lon,
    CASE WHEN isfinite(entry) THEN entry::DOUBLE END AS value
FROM entries
