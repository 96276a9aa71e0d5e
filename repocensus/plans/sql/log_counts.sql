SELECT *, try_cast(digits AS INTEGER)::BIGINT AS "value"
FROM (
    SELECT source_path, line_order, 'entrypoints' AS kind, entry_digits AS digits FROM parsed
    UNION ALL
    SELECT source_path, line_order, 'issues', issue_digits FROM parsed
)
WHERE digits IS NOT NULL
