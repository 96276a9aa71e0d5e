SELECT DISTINCT tag, repo_id FROM routes
