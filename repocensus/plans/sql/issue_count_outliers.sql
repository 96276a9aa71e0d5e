SELECT rule_id, project_name, entry_points::BIGINT AS entry_point_count, issues::BIGINT AS issue_count,
    entry_points * other_issues / other_entry_points AS expected_issues
FROM (
    SELECT *, sum(entry_points) OVER (PARTITION BY rule_id) - entry_points AS other_entry_points,
        sum(issues) OVER (PARTITION BY rule_id) - issues AS other_issues
    FROM (
        SELECT rule_id, project_name, sum(entry_point_count) AS entry_points, sum(issue_count) AS issues
        FROM runs GROUP BY ALL
    )
)
WHERE other_entry_points > 0 AND issues >= 10
    AND issues * other_entry_points > 3 * entry_points * other_issues
