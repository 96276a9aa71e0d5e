SELECT project_name, rule_id, entry_point_count, issue_count, count(*) AS copies
FROM rule_history
GROUP BY ALL
