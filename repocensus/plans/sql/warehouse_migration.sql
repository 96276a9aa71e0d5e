SELECT stage, rule_id, table_format, count(*) AS run_count,
    count(DISTINCT project_name) AS project_count,
    sum(entry_point_count)::BIGINT AS entry_point_count, sum(issue_count)::BIGINT AS issue_count
FROM (
    SELECT 'old' AS stage, 'parquet' AS table_format, * FROM rule_history
    UNION ALL SELECT 'moved', 'orc', * FROM rule_history
    UNION ALL SELECT 'loaded', 'orc', * FROM all_runs
)
GROUP BY stage, rule_id, table_format
