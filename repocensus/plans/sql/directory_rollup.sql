SELECT repo_id, CASE WHEN "depth" = 0 THEN '' ELSE array_to_string(parts[1:"depth"], '/') || '/' END AS folder,
    "depth", count(*) AS total_files,
    count(*) FILTER ("depth" = len(parts) - 1) AS direct_files,
    count(*) FILTER (ends_with(entry, '.cs')) AS cs_files
FROM (
    SELECT *, unnest(range(len(parts))) AS "depth"
    FROM (SELECT *, string_split(entry, '/') AS parts FROM files)
)
GROUP BY 1, 2, 3
