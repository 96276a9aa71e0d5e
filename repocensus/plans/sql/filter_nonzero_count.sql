SELECT source_path, repo_id, count(*) AS file_count
FROM entries
WHERE ends_with(entry, '.cs')
GROUP BY ALL
