SELECT 'pom' AS tag, repo_id FROM entries WHERE folded = 'pom.xml'
UNION
SELECT 'gradle', repo_id FROM entries WHERE folded = 'build.gradle'
