SELECT source_path, repo_id, line, entry FROM entries WHERE folded = 'pom.xml'
