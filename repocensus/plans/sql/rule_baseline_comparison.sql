SELECT rule_id,
    count(*) FILTER (new_peak > old_peak) AS more_issues,
    count(*) FILTER (new_peak < old_peak) AS fewer_issues,
    count(*) FILTER (new_peak = old_peak) AS same_issues,
    count(*) FILTER (old_peak IS NULL) AS only_new,
    count(*) FILTER (new_peak IS NULL) AS only_old
FROM (SELECT rule_id, project_name, max(issue_count) AS new_peak FROM runs GROUP BY ALL)
FULL JOIN (SELECT rule_id, project_name, max(issue_count) AS old_peak FROM rule_history GROUP BY ALL)
    USING (rule_id, project_name)
GROUP BY rule_id
