SELECT variable, fhr, count(*) AS n_cases,
    avg(
        list_avg(list_transform(usable, lambda m: abs(m - observed)))
        - list_avg(flatten(list_transform(usable, lambda a: list_transform(usable, lambda b: abs(a - b))))) / 2
    ) AS crps,
    avg((k / n - happened) ** 2) AS brier
FROM {{ensemble_cases}}
GROUP BY ALL
