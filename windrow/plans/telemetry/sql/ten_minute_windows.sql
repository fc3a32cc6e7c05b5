-- Each sample at every tick that it precedes by less than ten minutes.
SELECT *, ts > tick_ts - INTERVAL 5 MINUTES AS in_five_minutes
FROM (
    SELECT *, unnest(range(first_tick, first_tick + INTERVAL 10 MINUTES, INTERVAL 30 SECONDS)) AS tick_ts
    FROM {{ordered_samples}}
)
