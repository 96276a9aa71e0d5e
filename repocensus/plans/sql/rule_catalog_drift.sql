SELECT rule_id,
    CASE WHEN NOT listed THEN 'unlisted' WHEN old_runs > 0 THEN 'stopped' ELSE 'never_ran' END
        AS status,
    new_runs, old_runs
FROM (
    SELECT rule_id, bool_or(origin = 'catalog') AS listed,
        count(*) FILTER (origin = 'new') AS new_runs, count(*) FILTER (origin = 'old') AS old_runs
    FROM (
        SELECT rule_id, 'catalog' AS origin FROM rule_catalog
        UNION ALL SELECT rule_id, 'new' FROM runs
        UNION ALL SELECT rule_id, 'old' FROM rule_history
    )
    GROUP BY rule_id
)
WHERE NOT listed OR new_runs = 0
