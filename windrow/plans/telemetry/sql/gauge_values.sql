-- The value of each series at every tick at which it has one.
SELECT metric, job, instance, labels, any_value(label) AS label, tick_ts, arg_max(value, ts) AS value
FROM {{ten_minute_windows}}
WHERE in_five_minutes
GROUP BY ALL
