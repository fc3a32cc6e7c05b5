SELECT source, check_ts, status, CASE status
    WHEN 'no_data' THEN 'WARNING: No data received for ' || source
    WHEN 'no_success' THEN 'WARNING: No successful ingestion for ' || source
    ELSE 'WARNING: ' || source || ' data is missing. Last successful ingestion: '
        || replace(strftime(last_success, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        || ' (' || minutes_since::VARCHAR::DECIMAL(18, 1) || ' minutes ago)'
END AS message
FROM {{ingest_missing_data}}
WHERE status != 'ok'
