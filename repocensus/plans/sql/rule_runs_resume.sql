SELECT source_path, begin_line, project_name, rule_id, entry_point_count, issue_count FROM runs
