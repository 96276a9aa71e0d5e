SELECT source_path, count(*) AS line_count,
    count(*) FILTER (line IS NULL) AS null_lines,
    count(*) FILTER (regexp_full_match(line, '[ \t-\r]*')) AS blank_lines,
    count(*) FILTER (entry = '' AND NOT regexp_full_match(line, '[ \t-\r]*')) AS trailing_space_lines,
    count(*) FILTER (contains(extension, '/')) AS slash_extensions,
    count(nullif(entry, '')) - count(DISTINCT nullif(entry, '')) AS repeated_entries
FROM entries
GROUP BY source_path
