SELECT station, cycle_ts, fhr, variable, n AS n_members, list_avg(usable) AS mean_value,
    list_stddev_samp(usable) AS spread, list_min(usable) AS min_value, list_max(usable) AS max_value,
    len(list_filter(usable, lambda m: m > threshold)) / nullif(n, 0) AS probability
FROM {{usable_members}}
