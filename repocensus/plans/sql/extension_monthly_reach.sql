WITH dated AS (SELECT *, date_trunc('month', listed_at)::DATE AS crawl_month FROM entries)
SELECT crawl_month, extension, count(*) AS line_count, count(DISTINCT repo_id) AS repo_count,
    count(DISTINCT repo_id) / min(month_repos) AS repo_share
FROM dated
JOIN (SELECT crawl_month, count(DISTINCT repo_id) AS month_repos FROM dated GROUP BY ALL) USING (crawl_month)
WHERE extension IS NOT NULL
GROUP BY crawl_month, extension
