WITH checked AS {{checked_values}}, anchors AS (SELECT * FROM checked WHERE isfinite(value))
SELECT c.station, c.valid_ts, c.variable, c.value, c.step_flag, c.min_flag,
    coalesce(c.value, b.value + (a.value - b.value) * (c.place - b.place) / (a.place - b.place), b.value)
        AS filled_value,
    c.value IS NULL AND filled_value IS NOT NULL AS was_filled
FROM checked AS c
ASOF LEFT JOIN anchors AS b ON b.station = c.station AND b.variable = c.variable AND c.place > b.place
ASOF LEFT JOIN anchors AS a ON a.station = c.station AND a.variable = c.variable AND c.place < a.place
