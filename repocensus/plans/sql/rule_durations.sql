SELECT rule_id, run_count, timed_count, list_sum(times)::BIGINT AS total_ms,
    times[(timed_count * 50 + 99) // 100] AS p50_ms, times[(timed_count * 95 + 99) // 100] AS p95_ms,
    list_max(times) AS max_ms
FROM (
    SELECT rule_id, count(*) AS run_count, count(duration_ms) AS timed_count,
        list(duration_ms ORDER BY duration_ms NULLS LAST) AS times
    FROM runs GROUP BY rule_id
)
