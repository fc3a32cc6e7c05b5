-- The accepted lines of all station files, typed.
WITH lines AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS texts FROM station_files)
), split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
        lambda field: trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')
    ) AS fields
    FROM lines
), picked AS (
    SELECT body.file_id, body.fields[list_position(head.fields, 'valid')] AS written, list_transform(
        ['tmpf', 'dwpf', 'sknt', 'drct', 'p01i', 'mslp', 'vsby'],
        lambda name: try_cast(regexp_extract(
            body.fields[list_position(head.fields, name)], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE)
    ) AS numbers
    FROM split AS body
    JOIN split AS head ON head.file_id = body.file_id AND head.line_no = 1
    WHERE body.line_no > 1 AND len(body.fields) >= len(head.fields)
)
SELECT file_id, file_name, fetched_at,
    CASE WHEN contains(file_name, '_') THEN split_part(file_name, '_', 1) ELSE 'UNKNOWN' END AS station,
    try_strptime(written, '%Y-%m-%d %H:%M') AS valid_ts,
    numbers[1] AS temperature, numbers[2] AS dewpoint, numbers[3] AS wind_speed, numbers[4] AS wind_direction,
    numbers[5] AS precipitation, numbers[6] AS pressure, numbers[7] AS visibility
FROM picked JOIN station_files USING (file_id)
WHERE strftime(valid_ts, '%Y-%m-%d %H:%M') = written
