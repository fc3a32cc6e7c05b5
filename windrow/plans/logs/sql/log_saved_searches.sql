WITH tested AS (
    SELECT DISTINCT line_id, ts, service, line,
        regexp_matches(folded, 'error|exception|fail') AS errors,
        contains(line, 'download') AND regexp_matches(folded, 'fail|error|timeout') AS download_issues,
        regexp_matches(folded, 'unauthorized|forbidden|denied') AS auth_failures,
        NOT regexp_matches(line, 'DEBUG|INFO|debug') AS not_routine,
        service = 'celery-worker' AND contains(line, 'GFS') AND contains(folded, 'error') AS gfs_errors,
        service = 'celery-worker' AND contains(line, 'ingest_gfs_cycle') AND contains(folded, 'error') AS task_failures,
        service = 'celery-worker' AND regexp_matches(folded, 'gfs|hrrr') AS models,
        service = 'backend' AND regexp_matches(line, '400|401|403|404|500|502|503') AS failed_requests
    FROM (SELECT *, lower(regexp_replace(line, '[^ -~]', '?', 'g')) AS folded FROM log_lines)
)
SELECT search, line_id, ts, service, line
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (line_id, ts, service, line)) INTO NAME search VALUE is_found)
WHERE is_found
