SELECT *, (sum(n_events) OVER (PARTITION BY source, status, error_type ORDER BY hour_ts))::BIGINT AS counter_value
FROM (
    SELECT source, if(success, 'success', 'failure') AS status,
        if(success, '', coalesce(error_type, 'Unknown')) AS error_type,
        date_trunc('hour', ts) AS hour_ts, count(DISTINCT event_id) AS n_events
    FROM ingest_events
    GROUP BY ALL
)
