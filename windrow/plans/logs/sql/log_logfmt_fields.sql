WITH lines AS (
    SELECT DISTINCT line_id, regexp_extract_all(line, '(?s)\w+(=("([^"\\]|\\.)*"|[^ "]*))?') AS tokens
    FROM log_lines
    WHERE contains(line, '=') AND regexp_full_match(line || ' ', '(?s) *(\w+(=("([^"\\]|\\.)*"|[^ "]*))? +)+')
), fields AS (
    SELECT line_id, generate_subscripts(tokens, 1) AS place,
        regexp_extract(unnest(tokens), '(?s)^(\w+)=?(.*)$', ['field', 'written']) AS token
    FROM lines
)
SELECT line_id, token.field, arg_min(
    if(token.written LIKE '"%', regexp_replace(token.written[2:-2], '(?s)\\(.)', '\1', 'g'), token.written), place
) AS value
FROM fields
GROUP BY ALL
