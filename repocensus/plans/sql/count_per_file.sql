SELECT source_path, repo_id, count(*) FILTER (ends_with(entry, '.cs')) AS file_count
FROM entries
GROUP BY ALL
