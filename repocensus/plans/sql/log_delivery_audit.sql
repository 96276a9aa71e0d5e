SELECT source_path, count(*) AS line_count, sum(copies - 1)::BIGINT AS repeated_rows,
    max(line_order) - min(line_order) + 1 - count(*) AS missing_lines,
    count(*) FILTER (line IS NULL) AS null_lines,
    count(*) FILTER (received_at > first_received) AS late_lines
FROM (
    SELECT *, min(received_at) OVER (PARTITION BY source_path ORDER BY line_order DESC) AS first_received
    FROM (SELECT source_path, line_order, line, received_at, count(*) AS copies FROM log_lines GROUP BY ALL)
)
GROUP BY source_path
