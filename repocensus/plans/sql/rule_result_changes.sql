WITH pairs AS (
    SELECT a.project_name, a.source_path AS old_path, b.source_path AS new_path
    FROM logs a JOIN logs b ON a.project_name = b.project_name AND b.log_no = a.log_no + 1
),
old_results AS (
    SELECT p.*, rule_id, sum(entry_point_count)::BIGINT AS old_entry_points,
        sum(issue_count)::BIGINT AS old_issues
    FROM pairs p JOIN runs ON source_path = old_path GROUP BY ALL
),
new_results AS (
    SELECT p.*, rule_id, sum(entry_point_count)::BIGINT AS new_entry_points,
        sum(issue_count)::BIGINT AS new_issues
    FROM pairs p JOIN runs ON source_path = new_path GROUP BY ALL
)
SELECT project_name, old_path, new_path, rule_id,
    CASE WHEN old_issues IS NULL THEN 'appeared' WHEN new_issues IS NULL THEN 'vanished'
        ELSE 'changed' END AS change,
    old_entry_points, old_issues, new_entry_points, new_issues
FROM old_results FULL JOIN new_results USING (project_name, old_path, new_path, rule_id)
WHERE old_entry_points IS DISTINCT FROM new_entry_points OR old_issues IS DISTINCT FROM new_issues
