SELECT tag, count(*) AS repo_count,
    count(*) FILTER (repo_id IN (SELECT repo_id FROM logs)) AS logged_count,
    count(*) FILTER (repo_id IN (SELECT repo_id FROM runs)) AS completed_count,
    count(*) FILTER (repo_id IN (SELECT repo_id FROM runs WHERE issue_count > 0)) AS with_issues_count
FROM repo_tags
GROUP BY tag
