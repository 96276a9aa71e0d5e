SELECT repo_id, source_path,
    first_value(source_path) OVER (
        PARTITION BY file_set ORDER BY listed_at NULLS FIRST, source_path) AS original_path,
    len(file_set) AS file_count
FROM listings
JOIN (
    SELECT repo_id, source_path, list(DISTINCT entry ORDER BY entry) AS file_set
    FROM entries WHERE entry <> '' GROUP BY ALL
) USING (repo_id, source_path)
QUALIFY source_path <> original_path
