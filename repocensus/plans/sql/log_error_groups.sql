SELECT message, rule_id, count(*) AS line_count, count(DISTINCT project_name) AS project_count,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (
    SELECT project_name, logged_at, coalesce(rule_id, '(none)') AS rule_id,
        regexp_replace(
            regexp_extract(line, '(?s)\[ERROR\][ \t-\r]*(.*?)[ \t-\r]*$', 1), '[0-9]+', '#', 'g'
        ) AS message
    FROM placed WHERE contains(line, '[ERROR]')
)
GROUP BY message, rule_id
