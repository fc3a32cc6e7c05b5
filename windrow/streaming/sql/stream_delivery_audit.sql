WITH cutoffs AS (
    SELECT received_at::DATE AS delivery_date,
        date_trunc('millisecond', max(max(valid_ts)) OVER earlier) - INTERVAL 2 HOURS AS cutoff_ts
    FROM station_obs
    GROUP BY delivery_date
    WINDOW earlier AS (ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, coalesce(valid_ts <= cutoff_ts, false) AS is_late
    FROM station_obs JOIN cutoffs ON received_at::DATE = delivery_date
)
SELECT delivery_date, cutoff_ts, count(*) AS n_rows, count(*) FILTER (is_late) AS n_late,
    count(DISTINCT report_id) FILTER (NOT is_late) AS n_accepted, n_rows - n_late - n_accepted AS n_repeated
FROM judged
GROUP BY delivery_date, cutoff_ts
