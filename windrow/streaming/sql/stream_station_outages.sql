SELECT station, received_at AS last_received, received_at + INTERVAL 2 HOURS AS missing_since
FROM (SELECT DISTINCT station, received_at FROM station_obs)
QUALIFY coalesce(lead(received_at) OVER (PARTITION BY station ORDER BY received_at) > missing_since, true)
    AND missing_since + INTERVAL 10 MINUTES <= date_trunc('millisecond', max(received_at) OVER ())
