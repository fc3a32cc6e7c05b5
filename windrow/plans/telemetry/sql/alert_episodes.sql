-- The unbroken runs of ticks in "breaches", which the including statement defines.
WITH numbered AS (
    SELECT *,
        epoch(tick_ts) - 30 * row_number() OVER (PARTITION BY alert, job, instance, labels ORDER BY tick_ts) AS run
    FROM breaches
)
SELECT alert, job, instance, labels, min(tick_ts) AS started_at, max(tick_ts) AS ended_at,
    CASE WHEN started_at + to_minutes(hold) <= ended_at THEN started_at + to_minutes(hold) END AS fired_at
FROM numbered
GROUP BY alert, job, instance, labels, hold, run
