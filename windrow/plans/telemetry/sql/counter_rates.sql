SELECT metric, job, instance, labels, tick_ts, sum(gain) AS increase, sum(gain) / 300 AS rate,
    count(*) FILTER (is_reset) AS n_resets
FROM {{five_minute_gains}}
WHERE regexp_matches(metric, '_(total|sum|count)$')
GROUP BY ALL
