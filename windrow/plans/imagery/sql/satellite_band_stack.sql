SELECT product, satellite, scan_ts, y, x, list(band ORDER BY band) AS bands, list(value ORDER BY band) AS band_values
FROM (
    FROM {{image_pixels}}
    QUALIFY row_number() OVER (PARTITION BY product, satellite, scan_ts, band, y, x ORDER BY path DESC) = 1
)
GROUP BY ALL
