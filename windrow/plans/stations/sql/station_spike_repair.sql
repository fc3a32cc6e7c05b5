WITH judged AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'missing' WHEN isinf(value) OR step_flag OR min_flag THEN 'flagged' ELSE 'good'
    END AS status
    FROM {{checked_values}}
), good AS (SELECT * FROM judged WHERE status = 'good')
SELECT j.station, j.valid_ts, j.variable, j.status, coalesce(
    b.value + (a.value - b.value) * epoch(j.valid_ts - b.valid_ts) / epoch(a.valid_ts - b.valid_ts), b.value
) AS clean_value
FROM judged AS j
ASOF LEFT JOIN good AS b ON b.station = j.station AND b.variable = j.variable AND j.valid_ts >= b.valid_ts
ASOF LEFT JOIN good AS a ON a.station = j.station AND a.variable = j.variable AND j.valid_ts < a.valid_ts
