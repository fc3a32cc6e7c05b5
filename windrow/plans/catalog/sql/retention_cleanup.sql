SELECT bucket, path, source, feed, data_ts AS cycle_ts,
    dense_rank() OVER (PARTITION BY bucket, source, feed, product ORDER BY data_ts DESC) AS cycle_rank, size_bytes
FROM {{well_formed_files}}
QUALIFY cycle_rank > 3
