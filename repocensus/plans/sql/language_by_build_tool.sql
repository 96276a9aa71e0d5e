SELECT tag, language_name, len(sizes) AS repo_count, list_sum(sizes)::BIGINT AS total_files,
    sizes[(len(sizes) * 50 + 99) // 100] AS p50_files, sizes[(len(sizes) * 90 + 99) // 100] AS p90_files
FROM (
    SELECT tag, coalesce(language_name, 'none') AS language_name, list_sort(list(coalesce(size, 0))) AS sizes
    FROM repo_tags
    LEFT JOIN (FROM language_counts WHERE is_primary) USING (repo_id)
    LEFT JOIN (SELECT repo_id, count(*) AS size FROM files GROUP BY repo_id) USING (repo_id)
    GROUP BY 1, 2
)
