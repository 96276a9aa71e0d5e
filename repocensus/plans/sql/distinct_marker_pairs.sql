SELECT DISTINCT entry, repo_id FROM entries WHERE folded = 'pom.xml'
