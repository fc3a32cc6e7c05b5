-- Per station and time, the values of the most recently fetched file that names the station.
SELECT station, valid_ts, max(COLUMNS('temperature|dewpoint|wind_.*|precipitation|pressure|visibility'))
FROM {{accepted_lines}}
WHERE contains(file_name, '_')
GROUP BY station, valid_ts, fetched_at, file_id
QUALIFY row_number() OVER (PARTITION BY station, valid_ts ORDER BY fetched_at DESC, file_id DESC) = 1
