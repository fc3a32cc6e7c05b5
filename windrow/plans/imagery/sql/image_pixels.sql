-- Every pixel of the image of every distinct tile that has variables.
WITH images AS (
    SELECT path, y0, x0,
        coalesce(list_filter(variables, lambda v: regexp_matches(v.name, 'Rad|CMI'))[1], variables[1]) AS image
    FROM (SELECT DISTINCT * FROM satellite_tiles)
), entries AS (
    SELECT path, y0, x0, image.name AS variable,
        unnest(flatten(image.pixels)) AS entry, generate_subscripts(flatten(image.pixels), 1) - 1 AS place
    FROM images
)
SELECT path, variable, split_part(path, '/', 2) AS product, regexp_extract(path, '_G(\d\d)_s', 1) AS satellite,
    coalesce(try_cast(regexp_extract(path, '-M6C(\d\d)_G', 1) AS INT), 0) AS band,
    strptime(regexp_extract(path, '_s(\d{13})', 1), '%Y%j%H%M%S') AS scan_ts,
    (y0 + place // 8)::INT AS y, (x0 + place % 8)::INT AS x, CASE WHEN isfinite(entry) THEN entry::DOUBLE END AS value
FROM entries
