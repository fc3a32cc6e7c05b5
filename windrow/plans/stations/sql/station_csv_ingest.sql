SELECT * EXCLUDE (file_name, fetched_at) FROM {{accepted_lines}}
