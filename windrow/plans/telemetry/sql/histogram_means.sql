WITH rates AS {{counter_rates}}
SELECT histogram, job, instance, labels, tick_ts, c.increase AS observations,
    s.increase / nullif(c.increase, 0) AS mean_value
FROM (SELECT *, metric[:-5] AS histogram FROM rates WHERE suffix(metric, '_sum')) AS s
JOIN (SELECT *, metric[:-7] AS histogram FROM rates WHERE suffix(metric, '_count')) AS c
    USING (histogram, job, instance, labels, tick_ts)
