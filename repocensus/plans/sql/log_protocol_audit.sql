SELECT source_path, line_order, problem, CASE WHEN inside THEN rule_id END AS open_rule_id
FROM (
    SELECT *, 'ignored_begin' AS problem FROM placed WHERE inside AND entry_digits IS NOT NULL
    UNION ALL
    SELECT *, 'stray_issues' FROM placed WHERE NOT inside AND issue_digits IS NOT NULL
    UNION ALL
    SELECT *, 'stray_done' FROM placed WHERE NOT inside AND is_done AND entry_digits IS NULL
    UNION ALL
    SELECT *, 'foreign_issues' FROM placed WHERE inside AND issues_rule_id <> rule_id
    UNION ALL
    SELECT *, 'overwritten_issues' FROM placed WHERE inside AND issue_digits IS NOT NULL
    QUALIFY line_order < max(line_order) OVER (PARTITION BY source_path, block_no)
)
