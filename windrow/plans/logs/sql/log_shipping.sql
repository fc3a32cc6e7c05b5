SELECT line_id, project, service, CASE WHEN container LIKE '/%' THEN container[2:] END AS container_name,
    level, logger, coalesce(message, line) AS message,
    CASE WHEN created >= -62135596800 AND created < 253402300800
        THEN make_timestamp((created * 1e6)::BIGINT) ELSE ts
    END AS event_ts
FROM {{parsed_lines}}
