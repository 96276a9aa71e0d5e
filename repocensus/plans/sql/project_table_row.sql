SELECT project_name AS "projectName", rule_id AS "ruleId",
    entry_point_count AS "entryPointCount", issue_count AS "issueCount"
FROM runs
