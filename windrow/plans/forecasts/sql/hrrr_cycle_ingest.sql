WITH cycles AS (
    SELECT cycle_ts, list(DISTINCT fhr) AS hours, count(*) AS n_cells, count(*) FILTER (value IS NULL) AS n_missing
    FROM {{forecast_cells}}
    WHERE model = 'hrrr' AND fhr BETWEEN 0 AND 18 AND cycle_ts = date_trunc('hour', cycle_ts)
    GROUP BY ALL
), rejected AS (
    SELECT DISTINCT * FROM forecast_blocks WHERE model = 'hrrr' AND fhr NOT BETWEEN 0 AND 18
)
SELECT cycle_ts, strftime(cycle_ts, 'hrrr/%Y/%m/%d/%Hz.zarr') AS store_path, len(hours) AS files_processed,
    list_filter(range(19), lambda hour: hour NOT IN hours)::INT[] AS missing_hours, n_cells, n_missing,
    (SELECT count(*) FROM rejected WHERE rejected.cycle_ts = cycles.cycle_ts) AS n_rejected
FROM cycles
