SELECT entry, (place - 1) // 100 + 1 AS page_no, list(repo_id ORDER BY repo_id) AS repo_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY entry ORDER BY repo_id) AS place
    FROM files WHERE folded = 'pom.xml'
)
GROUP BY ALL
