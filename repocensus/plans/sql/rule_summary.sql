SELECT rule_id, count(*) AS run_count, count(DISTINCT project_name) AS project_count,
    count(DISTINCT project_name) FILTER (r.issue_count > 0) AS projects_with_issues,
    sum(r.entry_point_count)::BIGINT AS entry_point_count, sum(r.issue_count)::BIGINT AS issue_count,
    sum(r.issue_count) / nullif(sum(r.entry_point_count), 0) AS issues_per_entry_point
FROM runs r
GROUP BY rule_id
