-- Every gate that has a value, with its offset from the site and its position.
WITH gates AS (
    SELECT * EXCLUDE (gates), unnest(gates)::DOUBLE AS value,
        first_gate_m + (generate_subscripts(gates, 1) - 1) * gate_spacing_m AS range_m
    FROM {{ray_moments}}
)
SELECT station, scan_ts, moment, unit, value,
    range_m * sin(radians(azimuth_deg)) AS east, range_m * cos(radians(azimuth_deg)) AS north,
    site_lat + north / 111195 AS lat,
    site_lon + east / (111195 * cos(radians(site_lat))) AS unwrapped,
    unwrapped - 360 * floor((unwrapped + 180) / 360) AS lon
FROM gates
WHERE isfinite(value)
