SELECT source_path, logged_at AS silent_from,
    lead(logged_at) OVER (PARTITION BY source_path ORDER BY logged_at) AS silent_until,
    max(line_order) AS last_line
FROM log_lines
WHERE logged_at IS NOT NULL
GROUP BY source_path, logged_at
QUALIFY silent_from + INTERVAL 10 MINUTE <= coalesce(silent_until, (
    CASE WHEN source_path IN (SELECT source_path FROM blocks WHERE end_line IS NULL)
        THEN (SELECT max(logged_at) FROM log_lines) END))
