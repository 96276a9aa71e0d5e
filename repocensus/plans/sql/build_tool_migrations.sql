SELECT a.tools AS from_tools, b.tools AS to_tools, count(*) AS move_count,
    count(DISTINCT a.repo_id) AS repo_count
FROM listing_tools a
JOIN listing_tools b ON b.repo_id = a.repo_id AND b.listing_no = a.listing_no + 1
WHERE a.tools <> b.tools
GROUP BY ALL
