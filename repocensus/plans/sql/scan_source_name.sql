SELECT source_path, regexp_extract(source_path, '[^/]*$') AS source_name
FROM (SELECT source_path FROM listing_files UNION ALL SELECT source_path FROM log_files)
