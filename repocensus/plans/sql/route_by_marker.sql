SELECT DISTINCT tag, entry, repo_id FROM routes
