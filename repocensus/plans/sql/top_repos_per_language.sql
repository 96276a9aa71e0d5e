SELECT language_name,
    row_number() OVER (PARTITION BY language_name ORDER BY file_count DESC, repo_id) AS place,
    repo_id, file_count
FROM language_counts SEMI JOIN routes USING (repo_id)
QUALIFY place <= 20
