SELECT source_path, repo_id, entry, extension FROM entries WHERE extension IS NOT NULL
