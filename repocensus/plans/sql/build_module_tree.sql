WITH modules AS (
    SELECT DISTINCT repo_id, regexp_replace(entry, '[^/]*$', '') AS module_path
    FROM files
    WHERE regexp_extract(folded, '[^/]*$') IN ('pom.xml', 'build.gradle', 'composer.json')
),
family AS (
    SELECT m.repo_id, m.module_path, max(a.module_path) AS parent_path, count(a.module_path) AS "depth"
    FROM modules m LEFT JOIN modules a ON a.repo_id = m.repo_id
        AND a.module_path <> m.module_path AND starts_with(m.module_path, a.module_path)
    GROUP BY ALL
),
owners AS (
    SELECT f.repo_id, entry, max(module_path) AS module_path
    FROM files f JOIN modules m ON m.repo_id = f.repo_id AND starts_with(entry, module_path)
    GROUP BY ALL
)
SELECT f.*, count(*) AS file_count FROM family f JOIN owners USING (repo_id, module_path) GROUP BY ALL
