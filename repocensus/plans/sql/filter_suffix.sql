SELECT source_path, repo_id, entry FROM entries WHERE ends_with(entry, '.cs')
