SELECT source_path, regexp_extract(source_path, '[^/]*$') AS source_name,
    length(hex(content)) // 2 AS size_bytes
FROM listing_files
WHERE regexp_full_match(source_path, 'landing/listings/2025-07/b[^/]/[^/]*')
