-- The report with the greatest id for each station and time.
SELECT *
FROM station_obs
QUALIFY row_number() OVER (PARTITION BY station, valid_ts ORDER BY report_id DESC) = 1
