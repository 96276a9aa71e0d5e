SELECT repo_id,
    CASE WHEN source_path IS NULL THEN 'never'
        WHEN source_path IN (SELECT source_path FROM blocks WHERE end_line IS NULL) THEN 'unfinished'
        WHEN last_listed > logged_at THEN 'stale' END AS reason,
    last_listed, logged_at AS last_logged
FROM (SELECT repo_id, max(listed_at) AS last_listed FROM listings GROUP BY repo_id)
LEFT JOIN (
    FROM logs
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY logged_at DESC NULLS LAST, source_path DESC) = 1
) USING (repo_id)
WHERE reason IS NOT NULL AND repo_id IN (
    SELECT repo_id FROM files
    WHERE folded IN ('pom.xml', 'build.gradle', 'composer.json') OR ends_with(entry, '.cs')
)
