SELECT source_path, repo_id, entry, extension FROM entries WHERE line IS NOT NULL
