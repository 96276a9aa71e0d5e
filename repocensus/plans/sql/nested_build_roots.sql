SELECT repo_id, tag, first(build_root ORDER BY parts, build_root) AS build_root,
    count(DISTINCT entry) AS nested_count
FROM (
    SELECT repo_id, tag, entry, regexp_replace(entry, '/[^/]*$', '') AS build_root,
        len(string_split(entry, '/')) AS parts
    FROM files JOIN build_markers ON ends_with(folded, '/' || lower(marker))
) ANTI JOIN routes USING (repo_id, tag)
GROUP BY repo_id, tag
