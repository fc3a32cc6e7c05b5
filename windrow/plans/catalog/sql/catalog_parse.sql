SELECT bucket, path, source IS NOT NULL AS well_formed, source, feed, data_ts, fhr,
    data_ts + to_hours(fhr) AS valid_ts, product, band, scan_end_ts, version
FROM (SELECT DISTINCT bucket, path FROM file_listing)
LEFT JOIN {{well_formed_files}} USING (bucket, path)
