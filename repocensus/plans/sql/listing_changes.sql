WITH pairs AS (
    SELECT a.repo_id, a.source_path AS old_path, b.source_path AS new_path
    FROM listings a JOIN listings b ON a.repo_id = b.repo_id AND b.listing_no = a.listing_no + 1
),
old_files AS (
    SELECT p.*, entry FROM pairs p JOIN entries e ON e.repo_id = p.repo_id AND source_path = old_path
),
new_files AS (
    SELECT p.*, entry FROM pairs p JOIN entries e ON e.repo_id = p.repo_id AND source_path = new_path
)
SELECT *, 'added' AS change FROM (FROM new_files EXCEPT FROM old_files) WHERE entry <> ''
UNION ALL
SELECT *, 'removed' FROM (FROM old_files EXCEPT FROM new_files) WHERE entry <> ''
