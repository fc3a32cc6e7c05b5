SELECT *, max(high) OVER week AS high_7d, min(low) OVER week AS low_7d
FROM (
    SELECT station, valid_ts::DATE AS obs_date, count(*) AS n_reports,
        max(temperature) FILTER (isfinite(temperature)) AS high,
        min(temperature) FILTER (isfinite(temperature)) AS low,
        100 * avg((precipitation > 0)::INT) FILTER (isfinite(precipitation)) AS wet_percent
    FROM {{latest_reports}}
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY station ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING)
