SELECT source_path, line_order, begin_rule_id, entry_digits, issues_rule_id, issue_digits, is_done
FROM parsed
WHERE entry_digits IS NOT NULL OR issue_digits IS NOT NULL OR is_done
