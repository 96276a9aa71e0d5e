WITH stretches AS (
    SELECT repo_id, tools, min(listing_no) AS first_no, count(*) AS listing_count,
        first(listed_at ORDER BY listing_no) AS valid_from
    FROM (
        SELECT *, listing_no - row_number() OVER (PARTITION BY repo_id, tools ORDER BY listing_no) AS island
        FROM listing_tools
    )
    GROUP BY repo_id, tools, island
)
SELECT repo_id, row_number() OVER by_time AS version_no, tools, listing_count, valid_from,
    lead(valid_from) OVER by_time AS valid_to, lead(first_no) OVER by_time IS NULL AS is_current
FROM stretches
WINDOW by_time AS (PARTITION BY repo_id ORDER BY first_no)
