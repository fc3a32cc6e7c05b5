SELECT variable, least(10 * k // n, 9)::INT AS bin, count(*) AS n_cases, avg(k / n) AS mean_probability,
    avg(happened) AS observed_frequency
FROM {{ensemble_cases}}
GROUP BY ALL
