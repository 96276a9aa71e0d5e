SELECT rule_id, row_number() OVER (PARTITION BY rule_id ORDER BY issue_count DESC, project_name) AS place,
    project_name, issue_count
FROM (SELECT rule_id, project_name, max(issue_count) AS issue_count FROM runs GROUP BY ALL)
WHERE issue_count > 0
QUALIFY place <= 10
