WITH rain AS (
    SELECT model, if(model = 'gfs', prate * 3600, apcp) AS forecast, precipitation * 25.4::DOUBLE AS observed,
        unnest([1, 5, 25]) AS threshold_mm
    FROM {{forecast_observation_pairs}}
), events AS (
    SELECT model, threshold_mm, forecast >= threshold_mm AS foreseen, observed >= threshold_mm AS seen
    FROM rain
    WHERE isfinite(forecast) AND isfinite(observed)
)
SELECT model, threshold_mm,
    count(*) FILTER (foreseen AND seen) AS hits, count(*) FILTER (NOT foreseen AND seen) AS misses,
    count(*) FILTER (foreseen AND NOT seen) AS false_alarms,
    count(*) FILTER (NOT foreseen AND NOT seen) AS correct_negatives,
    avg(foreseen::INT) FILTER (seen) AS pod, avg((NOT seen)::INT) FILTER (foreseen) AS far,
    avg((foreseen AND seen)::INT) FILTER (foreseen OR seen) AS csi
FROM events
GROUP BY ALL
