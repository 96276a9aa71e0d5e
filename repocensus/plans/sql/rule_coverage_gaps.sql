SELECT repo_id, rule_id, language_name, file_count
FROM language_counts
JOIN rule_catalog USING (language_name)
SEMI JOIN logs USING (repo_id)
ANTI JOIN runs USING (repo_id, rule_id)
WHERE is_default
