SELECT repo_id || ': ' || count(*) AS line
FROM entries
WHERE ends_with(entry, '.cs')
GROUP BY source_path, repo_id
