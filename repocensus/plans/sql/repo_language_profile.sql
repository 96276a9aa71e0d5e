SELECT repo_id, language_name, file_count,
    file_count / sum(file_count) OVER (PARTITION BY repo_id) AS "share", is_primary
FROM language_counts
