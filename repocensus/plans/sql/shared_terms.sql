-- The terms that the other statements in this folder build on.
WITH RECURSIVE
entries AS (
    SELECT *,
        CASE WHEN contains(substr(entry, 2), '.') THEN regexp_extract(entry, '[^.]*$') END AS extension,
        regexp_extract(entry, '[^/]*$') AS file_name,
        lower(translate(entry, chr(304) || chr(305) || chr(383) || chr(8490), 'iisk')) AS folded
    FROM (SELECT *, regexp_extract(line, '[^ \t\n\x0B\f\r]*$') AS entry FROM listing_lines)
),
repos AS (SELECT DISTINCT repo_id FROM listing_lines),
files AS (SELECT DISTINCT repo_id, entry, file_name, folded FROM entries WHERE entry <> ''),
listings AS (
    SELECT *, row_number() OVER (
        PARTITION BY repo_id ORDER BY listed_at NULLS FIRST, source_path) AS listing_no
    FROM (SELECT repo_id, source_path, max(listed_at) AS listed_at FROM listing_lines GROUP BY ALL)
),
routes AS (
    SELECT DISTINCT tag, entry, repo_id, source_path
    FROM entries JOIN build_markers ON folded = lower(marker)
),
listing_tools AS (
    SELECT l.*, coalesce(string_agg(DISTINCT tag, '+' ORDER BY tag), 'none') AS tools
    FROM listings l LEFT JOIN routes USING (repo_id, source_path)
    GROUP BY ALL
),
repo_tags AS (
    SELECT DISTINCT repo_id, coalesce(tag, 'none') AS tag FROM repos LEFT JOIN routes USING (repo_id)
),
language_counts AS (
    SELECT repo_id, language_name, count(*) AS file_count,
        row_number() OVER (PARTITION BY repo_id ORDER BY count(*) DESC, language_name) = 1 AS is_primary
    FROM (
        SELECT repo_id, entry, arg_max(language_name, length(suffix)) AS language_name
        FROM files JOIN language_suffixes ON ends_with(entry, suffix)
        GROUP BY repo_id, entry
    )
    GROUP BY repo_id, language_name
),
logs AS (
    SELECT *, regexp_replace(project_name, '\.log$', '') AS repo_id, row_number() OVER (
        PARTITION BY project_name ORDER BY logged_at NULLS FIRST, source_path) AS log_no
    FROM (SELECT project_name, source_path, max(logged_at) AS logged_at FROM log_lines GROUP BY ALL)
),
parsed AS (
    SELECT *,
        regexp_extract_all(line, '\[INFO\] rule: (\w*), entrypoints: (\d*)', 1)[1] AS begin_rule_id,
        regexp_extract_all(line, '\[INFO\] rule: (\w*), entrypoints: (\d*)', 2)[1] AS entry_digits,
        regexp_extract_all(line, '\[INFO\] rule: (\w*), issues: (\d*)', 1)[1] AS issues_rule_id,
        regexp_extract_all(line, '\[INFO\] rule: (\w*), issues: (\d*)', 2)[1] AS issue_digits,
        coalesce(regexp_matches(line, '\[INFO\] rule:[^\n\r\x{85}\x{2028}\x{2029}]*done'), false)
            AS is_done
    FROM (SELECT DISTINCT * FROM log_lines)
),
-- For every begin line: where its block would end, and which begin line would open the next.
possible_blocks AS MATERIALIZED (
    SELECT source_path, project_name, line_order AS begin_line, begin_rule_id AS rule_id,
        entry_digits, logged_at AS began_at,
        min(line_order) FILTER (is_done) OVER later AS end_line,
        min(following_begin) FILTER (is_done) OVER later AS next_begin
    FROM (
        SELECT *, min(line_order) FILTER (entry_digits IS NOT NULL) OVER (
            PARTITION BY source_path ORDER BY line_order
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS following_begin
        FROM parsed
    )
    WINDOW later AS (
        PARTITION BY source_path ORDER BY line_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY entry_digits IS NOT NULL
),
-- The real blocks are the chain that starts at a log's first begin line.
blocks AS (
    SELECT *, 1::BIGINT AS block_no FROM possible_blocks
    QUALIFY begin_line = min(begin_line) OVER (PARTITION BY source_path)
    UNION ALL
    SELECT p.*, b.block_no + 1
    FROM blocks b JOIN possible_blocks p ON p.source_path = b.source_path AND p.begin_line = b.next_begin
),
-- Every line, with its block if it lies in one.
placed AS (
    SELECT l.*, b.block_no, b.rule_id, b.begin_line, b.end_line,
        coalesce(l.line_order > b.begin_line, false) AS inside
    FROM parsed l LEFT JOIN blocks b ON l.source_path = b.source_path
        AND l.line_order >= b.begin_line AND l.line_order <= coalesce(b.end_line, 9223372036854775807)
),
runs AS (
    SELECT b.source_path, b.begin_line, b.project_name, b.rule_id, b.block_no,
        regexp_replace(b.project_name, '\.log$', '') AS repo_id,
        b.entry_digits::INTEGER::BIGINT AS entry_point_count,
        coalesce(arg_max(l.issue_digits, l.line_order), '0')::INTEGER::BIGINT AS issue_count,
        max(CASE WHEN l.line_order = b.end_line AND l.logged_at >= b.began_at
            THEN (epoch_us(l.logged_at) - epoch_us(b.began_at)) // 1000 END) AS duration_ms
    FROM blocks b JOIN placed l USING (source_path, block_no)
    WHERE l.inside AND b.end_line IS NOT NULL
    GROUP BY b.source_path, b.begin_line, b.project_name, b.rule_id, b.block_no, b.entry_digits
),
all_runs AS (
    SELECT project_name, rule_id, entry_point_count, issue_count FROM runs
    UNION ALL
    SELECT project_name, rule_id, entry_point_count, issue_count FROM rule_history
)
