SELECT tools, count(*) AS repo_count, count(*) / (SELECT count(*) FROM repos) AS "share"
FROM (SELECT string_agg(tag, '+' ORDER BY tag) AS tools FROM repo_tags GROUP BY repo_id)
GROUP BY tools
