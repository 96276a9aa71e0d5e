SELECT file_name, (place - 1) // 100 + 1 AS page_no, list(repo_id ORDER BY repo_id) AS repo_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY repo_id) AS place
    FROM (SELECT DISTINCT file_name, repo_id FROM files WHERE file_name <> '')
)
GROUP BY ALL
