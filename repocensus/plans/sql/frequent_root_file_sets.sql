WITH RECURSIVE
root_files AS (SELECT repo_id, entry FROM files WHERE NOT contains(entry, '/')),
threshold AS (SELECT greatest(3, (count(*) * 2 + 99) // 100) AS needed FROM repos),
-- One row per frequent set and repository that has it; each step adds a later name.
held AS (
    SELECT repo_id, entry AS file_names, entry AS last_name, 1::BIGINT AS set_size
    FROM root_files
    QUALIFY count(*) OVER (PARTITION BY entry) >= (FROM threshold)
    UNION ALL
    SELECT h.repo_id, h.file_names || '/' || r.entry, r.entry, h.set_size + 1
    FROM held h JOIN root_files r ON r.repo_id = h.repo_id AND r.entry > h.last_name
    QUALIFY count(*) OVER (PARTITION BY h.file_names, r.entry) >= (FROM threshold)
)
SELECT file_names, set_size, count(*) AS repo_count FROM held GROUP BY ALL
