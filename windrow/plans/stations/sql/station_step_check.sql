SELECT station, variable, count(*) AS n_reports, NOT bool_or(step_flag) AS is_consistent,
    coalesce(list(valid_ts ORDER BY valid_ts) FILTER (step_flag), []) AS flagged_times,
    count(*) FILTER (change > max_change * greatest(1, epoch(valid_ts - previous_ts) / 3600)) AS n_flagged_per_hour
FROM {{checked_values}}
WHERE variable != 'precipitation'
GROUP BY ALL
