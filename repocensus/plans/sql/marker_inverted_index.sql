SELECT entry, list(repo_id ORDER BY repo_id) AS repo_ids
FROM files
WHERE folded = 'pom.xml'
GROUP BY entry
