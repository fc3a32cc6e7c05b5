WITH read AS (
    SELECT *, list_transform(
        CASE kind WHEN 'forecast' THEN [lat, lon] ELSE string_split(bbox, ',') END,
        lambda text: try_cast(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE)
    ) AS numbers
    FROM service_requests
    WHERE kind IN ('forecast', 'radar')
)
SELECT request_id, kind, CASE
    WHEN kind = 'forecast' AND '' IN (coalesce(lat, ''), coalesce(lon, '')) THEN 'missing_coordinates'
    WHEN kind = 'forecast' AND list_count(numbers) < 2 THEN 'invalid_coordinates'
    WHEN kind = 'forecast' AND (abs(numbers[1]) > 90 OR abs(numbers[2]) > 180) THEN 'out_of_range'
    WHEN kind = 'radar' AND coalesce(bbox, '') = '' THEN 'missing_bbox'
    WHEN kind = 'radar' AND (len(numbers) != 4 OR list_count(numbers) != 4) THEN 'invalid_bbox'
    ELSE 'ok'
END AS outcome, CASE WHEN outcome = 'ok' THEN numbers END AS coordinates
FROM read
