WITH classes AS (
    SELECT repo_id, max(1::BIGINT << bits) AS size_class
    FROM (SELECT repo_id, count(*) AS size FROM files GROUP BY repo_id)
    JOIN range(62) powers (bits) ON (1::BIGINT << bits) <= size
    GROUP BY repo_id
)
SELECT coalesce(size_class, 0) AS size_class, count(*) AS log_count, count(block_no) AS unfinished_count,
    count(block_no) / count(*) AS unfinished_rate
FROM logs
LEFT JOIN classes USING (repo_id)
LEFT JOIN (FROM blocks WHERE end_line IS NULL) USING (source_path)
GROUP BY 1
