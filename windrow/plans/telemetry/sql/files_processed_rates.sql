SELECT concat(label['source']) AS source, concat(label['format']) AS format, tick_ts, sum(gain) AS files_per_minute
FROM {{five_minute_gains}}
WHERE metric = 'weather_files_processed_total' AND ts > tick_ts - INTERVAL 1 MINUTE
GROUP BY ALL
