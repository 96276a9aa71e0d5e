WITH per_rule AS (
    SELECT project_name, rule_id, count(*) AS run_total,
        sum(entry_point_count) AS entry_points, sum(issue_count) AS issues
    FROM runs GROUP BY ALL
)
SELECT project_name, log_count, coalesce(sum(run_total), 0)::BIGINT AS run_count,
    count(rule_id) AS rule_count,
    coalesce(sum(entry_points), 0)::BIGINT AS entry_point_count,
    coalesce(sum(issues), 0)::BIGINT AS issue_count,
    CASE WHEN run_count = 0 THEN 'no_runs' WHEN issue_count > 0 THEN 'issues'
        WHEN entry_point_count = 0 THEN 'no_entry_points' ELSE 'clean' END AS outcome,
    first(rule_id ORDER BY issues DESC, rule_id) FILTER (issues > 0) AS top_rule_id
FROM (SELECT project_name, count(*) AS log_count FROM logs GROUP BY ALL)
LEFT JOIN per_rule USING (project_name)
GROUP BY project_name, log_count
