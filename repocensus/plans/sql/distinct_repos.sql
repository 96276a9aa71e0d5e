SELECT DISTINCT repo_id FROM entries WHERE folded = 'pom.xml'
