SELECT project_name, rule_id, source_path, count(*) AS run_count,
    sum(entry_point_count)::BIGINT AS entry_point_count, sum(issue_count)::BIGINT AS issue_count
FROM (
    SELECT r.*, log_no FROM runs r JOIN logs USING (project_name, source_path)
    UNION ALL BY NAME
    SELECT *, 0 AS log_no FROM rule_history
)
GROUP BY project_name, rule_id, source_path, log_no
QUALIFY log_no = max(log_no) OVER (PARTITION BY project_name, rule_id)
