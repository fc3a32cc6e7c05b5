WITH times AS (
    SELECT *, valid_ts - lag(valid_ts) OVER (PARTITION BY station ORDER BY valid_ts) > INTERVAL 2 HOURS AS follows_gap
    FROM (SELECT DISTINCT station, valid_ts FROM station_obs)
)
SELECT station, min(valid_ts) AS first_ts, max(valid_ts) AS last_ts, count(*) AS n_reports
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY station ORDER BY valid_ts) AS gaps_before FROM times)
GROUP BY station, gaps_before
