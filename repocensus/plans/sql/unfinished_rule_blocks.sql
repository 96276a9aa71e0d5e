SELECT source_path, arg_min(project_name, line_order) AS project_name, rule_id, begin_line,
    count(*) - 1 AS lines_after,
    arg_max(line, line_order) FILTER (inside AND contains(line, '[ERROR]')) AS last_error
FROM placed
WHERE block_no IS NOT NULL AND end_line IS NULL
GROUP BY source_path, rule_id, begin_line
