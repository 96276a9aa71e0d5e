SELECT (3 - grouping(language_name) - grouping(category) - grouping(severity))::BIGINT AS "depth",
    language_name, category, severity, count(*) AS run_count,
    count(DISTINCT project_name) AS project_count,
    sum(entry_point_count)::BIGINT AS entry_point_count, sum(issue_count)::BIGINT AS issue_count
FROM (
    SELECT r.*, coalesce(language_name, 'unknown') AS language_name,
        coalesce(category, 'unknown') AS category, coalesce(severity, 'unknown') AS severity
    FROM all_runs r LEFT JOIN rule_catalog USING (rule_id)
)
GROUP BY ROLLUP (language_name, category, severity)
HAVING count(*) > 0
