WITH latest AS (
    SELECT repo_id, issue_count
    FROM logs
    JOIN (SELECT source_path, sum(issue_count)::BIGINT AS issue_count FROM runs GROUP BY ALL) USING (source_path)
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY logged_at DESC NULLS LAST, source_path DESC) = 1
),
sized AS (
    SELECT repo_id, min(language_name) FILTER (is_primary) AS language_name,
        sum(file_count)::BIGINT AS source_files
    FROM language_counts GROUP BY repo_id
)
SELECT repo_id, language_name, source_files, issue_count, issue_count / source_files AS issues_per_file,
    rank() OVER (PARTITION BY language_name ORDER BY issue_count / source_files DESC) AS place
FROM sized JOIN latest USING (repo_id)
