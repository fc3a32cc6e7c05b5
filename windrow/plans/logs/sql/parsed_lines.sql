-- The distinct lines with the members of those that are one JSON object.
WITH lines AS (
    SELECT DISTINCT *, CASE WHEN json_valid(line) THEN line ELSE '{}' END AS body FROM log_lines
)
SELECT * EXCLUDE (body),
    CASE WHEN json_type(body, '$.levelname') = 'VARCHAR' THEN body ->> '$.levelname' END AS level,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS logger,
    CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN body ->> '$.message' END AS message,
    CASE WHEN json_type(body, '$.created') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (body ->> '$.created')::DOUBLE END
        AS created
FROM lines
