SELECT station, valid_ts, report_id,
    bool_or(step_flag AND variable = 'temperature') AS temperature_flag,
    bool_or(step_flag AND variable = 'pressure') AS pressure_flag,
    bool_or(step_flag AND variable = 'wind_speed') AS wind_speed_flag,
    bool_or(min_flag) AS precipitation_flag
FROM {{checked_values}}
GROUP BY ALL
