SELECT model, cycle_ts, fhr, lat_idx, lon_idx, valid_ts, lat, lon,
    tmp - 273.15 AS temperature_c, temperature_c * 9 / 5 + 32 AS temperature_f,
    wind AS wind_mps, wind * 1.94384 AS wind_kt, wind * 2.23694 AS wind_mph, wind_from AS wind_direction,
    prmsl / 100 * 0.02953 AS pressure_inhg
FROM {{surface_fields}}
