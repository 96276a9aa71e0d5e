SELECT date_trunc('hour', logged_at) AS hour_start,
    coalesce(regexp_extract_all(line, '\[(TRACE|DEBUG|INFO|WARN|ERROR)\]', 1)[1], 'NONE') AS log_level,
    count(*) AS line_count, count(DISTINCT source_path) AS log_count
FROM parsed
WHERE logged_at IS NOT NULL
GROUP BY ALL
