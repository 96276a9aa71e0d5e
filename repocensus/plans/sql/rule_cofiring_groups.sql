WITH RECURSIVE
fired AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY rule_id) AS support
    FROM (SELECT DISTINCT project_name, rule_id FROM runs WHERE issue_count > 0)
),
links AS MATERIALIZED (
    SELECT a.rule_id, b.rule_id AS other
    FROM fired a JOIN fired b ON a.project_name = b.project_name AND a.rule_id <> b.rule_id
    GROUP BY a.rule_id, b.rule_id, a.support, b.support
    HAVING count(*) >= 2 AND count(*) * 100 >= 30 * (a.support + b.support - count(*))
),
reach AS (
    SELECT rule_id, rule_id AS reached FROM fired
    UNION
    SELECT r.rule_id, l.other FROM reach r JOIN links l ON l.rule_id = r.reached
)
SELECT rule_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.rule_id = reach.rule_id) AS link_count
FROM reach
GROUP BY rule_id
