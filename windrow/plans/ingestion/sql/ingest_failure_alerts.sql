WITH errors AS (
    SELECT event_id, coalesce(
        last_value(CASE WHEN NOT success THEN nullif(error, '') END IGNORE NULLS)
            OVER (PARTITION BY source ORDER BY ts, event_id),
        'Unknown'
    ) AS last_error
    FROM (SELECT DISTINCT * FROM ingest_events)
)
SELECT event_id, source, ts, consecutive_failures, consecutive_failures = 3 AS newly_firing, last_error, last_success,
    format(
        'ALERT: {} has failed {} consecutive times. Last error: {}. Last success: {}.',
        source, consecutive_failures, last_error,
        coalesce(replace(strftime(last_success, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'Never')
    ) AS message
FROM {{ingest_status_history}} JOIN errors USING (event_id)
WHERE consecutive_failures >= 3
