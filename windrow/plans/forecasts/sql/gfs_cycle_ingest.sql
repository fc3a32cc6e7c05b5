SELECT cycle_ts, fhr, variable, level_hpa, lat_idx // 180 AS chunk_lat, lon_idx // 360 AS chunk_lon, valid_ts,
    strftime(cycle_ts, 'gfs/%Y/%m/%d/%Hz.zarr') AS store_path,
    count(*) AS n_cells, count(*) FILTER (value IS NULL) AS n_missing,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM {{forecast_cells}}
WHERE model = 'gfs' AND fhr BETWEEN 0 AND 384 AND cycle_ts::TIME IN ('00:00:00', '06:00:00', '12:00:00', '18:00:00')
GROUP BY ALL
