SELECT project_name, rule_id, entry_point_count, issue_count FROM runs
