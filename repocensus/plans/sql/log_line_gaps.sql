SELECT source_path, line_order + 1 AS first_missing,
    lead(line_order) OVER (PARTITION BY source_path ORDER BY line_order) - 1 AS last_missing
FROM parsed
QUALIFY first_missing <= last_missing
