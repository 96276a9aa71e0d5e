WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY extension) AS support, (SELECT count(*) FROM repos) AS total
    FROM (SELECT DISTINCT repo_id, extension FROM entries WHERE extension IS NOT NULL)
)
SELECT a.extension AS extension_a, b.extension AS extension_b, count(*) AS repo_count,
    count(*) * a.total / (a.support * b.support) AS lift
FROM held a JOIN held b ON a.repo_id = b.repo_id AND a.extension < b.extension
GROUP BY a.extension, b.extension, a.support, b.support, a.total
HAVING count(*) >= 2 AND count(*) * 100 >= a.total
