WITH contents AS (
    SELECT repo_id, source_path, max(listed_at) AS listed_at,
        coalesce(list(DISTINCT entry ORDER BY entry) FILTER (entry <> ''), []) AS file_set
    FROM entries GROUP BY ALL
),
analyzed AS (
    SELECT l.*, c.file_set
    FROM logs l JOIN contents c ON c.repo_id = l.repo_id AND c.listed_at <= l.logged_at
    QUALIFY row_number() OVER (
        PARTITION BY l.project_name, l.source_path ORDER BY c.listed_at DESC, c.source_path DESC) = 1
),
results AS (SELECT source_path, rule_id, sum(issue_count) AS issues FROM runs GROUP BY ALL)
SELECT x.rule_id, count(*) AS compared_count, count(*) FILTER (x.issues <> y.issues) AS changed_count,
    changed_count / compared_count AS changed_share
FROM analyzed a
JOIN analyzed b ON b.project_name = a.project_name AND b.log_no = a.log_no + 1 AND b.file_set = a.file_set
JOIN results x ON x.source_path = a.source_path
JOIN results y ON y.source_path = b.source_path AND y.rule_id = x.rule_id
GROUP BY x.rule_id
