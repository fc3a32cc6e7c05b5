WITH long AS (
    UNPIVOT {{latest_reports}} ON temperature, dewpoint, wind_speed, pressure INTO NAME variable VALUE value
), centred AS (
    SELECT station, valid_ts, variable, value, median(value) OVER (PARTITION BY station, variable) AS median
    FROM long
    WHERE isfinite(value)
), scaled AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY station, variable) AS mad FROM centred
)
SELECT *, 0.6745::DOUBLE * (value - median) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
