SELECT source_path, line_order, issues_rule_id, issue_digits FROM parsed WHERE issue_digits IS NOT NULL
