WITH RECURSIVE
fired AS MATERIALIZED (SELECT DISTINCT project_name, rule_id FROM all_runs WHERE issue_count > 0),
picks AS (
    SELECT 0::BIGINT AS pick_no, '' AS project_name, 0::BIGINT AS new_rules, []::VARCHAR[] AS covered
    UNION ALL
    (
        SELECT pick_no + 1, f.project_name, count(*), list_concat(covered, list(rule_id))
        FROM picks JOIN fired f ON NOT list_contains(covered, rule_id)
        GROUP BY pick_no, covered, f.project_name
        ORDER BY count(*) DESC, f.project_name
        LIMIT 1
    )
)
SELECT pick_no, project_name, new_rules, len(covered) AS covered_rules FROM picks WHERE pick_no > 0
