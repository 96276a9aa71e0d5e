import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repocensus.operators import blocks, chunks, log_audits, runs
from repocensus.plans.catalog import discover_queries
from repocensus.plans.equivalent_sql import load_sql
from repocensus.sources.tables import read_table
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    log_rows,
    write_tables,
)


def begin(rule, count):
    return f"[INFO] rule: {rule}, entrypoints: {count}"


def issues(rule, count):
    return f"[INFO] rule: {rule}, issues: {count}"


def done(rule):
    return f"[INFO] rule: {rule} done"


VALID_CASES = {
    "basic": (
        [f"12:00 {begin('A', 3)}", "noise", issues("A", 2), done("A")],
        [("A", 3, 2)],
    ),
    "count resets": (
        [begin("A", 1), issues("A", "5, done"), begin("B", 2), done("B")],
        [("A", 1, 5), ("B", 2, 0)],
    ),
    "last count wins": (
        [begin("A", 1), issues("A", 9), issues("B", 4), done("C")],
        [("A", 1, 4)],
    ),
    "second begin": (
        [begin("A", 1), begin("B", 2), done("B"), done("A")],
        [("A", 1, 0)],
    ),
    "unclosed": ([begin("A", 1), "[ERROR] rule: A done", "[INFO] rule: A DONE"], []),
    "repeated": ([begin("A", 1), done("A")] * 2, [("A", 1, 0)] * 2),
    "opens and closes": (
        [begin("abandoned", 3), issues("A", 7), begin("abandoned", 4), done("A")],
        [("abandoned", 3, 7)],
    ),
    "empty id": (
        [begin("", "007"), issues("", 2147483647), "[INFO] rule:done"],
        [("", 7, 2147483647)],
    ),
    "id with colon": ([begin("java:A", 1), done("java:A")], []),
    "unused bad counts": (
        [issues("Z", ""), begin("A", 1), begin("B", ""), done("A")],
        [("A", 1, 0)],
    ),
}
INVALID_CASES = {
    "unclosed": [begin("A", "")],
    "overwritten": [begin("A", 1), issues("A", -1), issues("A", 2), done("A")],
    "overflow": [begin("A", 2147483648), done("A")],
    "on the closing line": [begin("A", 1), issues("A", ", done")],
}
LINE_TEMPLATES = [
    begin("A", "{}"),
    begin("abandoned", "{}"),
    issues("B", "{}"),
    issues("A", "{}, done"),
    done("A"),
    f"{issues('A', '{0}')} {begin('C', '1{0}')}",
    "noise",
]


def test_extracts_runs_from_valid_logs(spark):
    logs_df = create_dataframe(
        spark,
        "log_lines",
        log_rows({name: case[0] for name, case in VALID_CASES.items()}),
    )
    expected = [
        (name, *run)
        for name, (_, case_runs) in VALID_CASES.items()
        for run in case_runs
    ]
    assert_rows(runs.extract_runs(logs_df), expected)


@pytest.mark.parametrize("chunk_lines", [1, 100])
@pytest.mark.parametrize("name", INVALID_CASES)
def test_malformed_count_in_block_raises_on_count_action(spark, name, chunk_lines):
    logs_df = create_dataframe(
        spark, "log_lines", log_rows({"p.log": INVALID_CASES[name]})
    )
    with pytest.raises(PySparkException, match="Malformed count in p.log"):
        runs.extract_runs(logs_df, chunk_lines=chunk_lines).count()


@pytest.mark.parametrize("name", INVALID_CASES)
def test_malformed_count_raises_despite_downstream_filter(spark, name):
    logs_df = create_dataframe(
        spark, "log_lines", log_rows({"p.log": INVALID_CASES[name]})
    )
    with pytest.raises(PySparkException, match="Malformed count in p.log"):
        runs.extract_runs(logs_df).filter(
            "issue_count > 0 AND entry_point_count > 0"
        ).count()


def test_all_short_logs_match_sequential_reference(spark):
    logs = {
        f"{size}/{log_id}": [
            template.format(i) for i, template in enumerate(templates, 1)
        ]
        for size in range(1, 6)
        for log_id, templates in enumerate(product(LINE_TEMPLATES, repeat=size))
    }
    assert_rows(
        runs.extract_runs_with_location(
            create_dataframe(spark, "log_lines", log_rows(logs))
        ),
        plain.runs(logs),
    )


@pytest.mark.parametrize("chunk_lines", [1, 2])
def test_all_short_logs_match_reference_when_chunked(spark, monkeypatch, chunk_lines):
    monkeypatch.setattr(chunks, "MAX_NAMED_LOGS", 2)
    monkeypatch.setattr(chunks, "MAX_CHUNKS_PER_TASK", 1)
    logs = {
        str(log_id): [template.format(i) for i, template in enumerate(templates, 1)]
        for log_id, templates in enumerate(
            product(LINE_TEMPLATES, repeat=1 + 2 * chunk_lines)
        )
    }
    runs_df = runs.extract_runs_with_location(
        create_dataframe(spark, "log_lines", log_rows(logs)), chunk_lines=chunk_lines
    )
    assert_rows(runs_df, plain.runs(logs))


def test_long_unordered_logs_with_duplicates_match_reference(spark):
    rng = random.Random(7)
    template_pools = [
        LINE_TEMPLATES,
        LINE_TEMPLATES[1:2],
        LINE_TEMPLATES[1:3],
        LINE_TEMPLATES + ["noise"] * 400,
    ]
    logs = {
        f"{log_id}.log": [rng.choice(templates).format(i) for i in range(3000)]
        for log_id, templates in enumerate(template_pools)
    }
    logs["short.log"] = VALID_CASES["basic"][0]
    rows = log_rows(logs)
    rows += rng.sample(rows, 2000)
    rng.shuffle(rows)
    runs_df = runs.extract_runs_with_location(
        create_dataframe(spark, "log_lines", rows), chunk_lines=20
    )
    assert_rows(runs_df, plain.runs(logs))


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("segment_rule_blocks", blocks.block_lines),
        ("unfinished_rule_blocks", blocks.unfinished_blocks),
        ("reduce_rule_blocks", runs.timed_runs),
        ("log_protocol_audit", log_audits.protocol_problems),
        ("log_delivery_audit", log_audits.delivery_problems),
        ("log_line_gaps", log_audits.missing_ranges),
        ("log_error_groups", log_audits.error_groups),
    ],
)
def test_chunking_does_not_change_results(spark, data_dir, duck, name, operator):
    result_df = operator(read_table(spark, data_dir, "log_lines"), chunk_lines=3)
    assert_matches_sql(result_df, duck, load_sql(name))


def test_chunk_size_is_bounded_under_heavy_duplication(spark):
    rows = (
        log_rows({"long": ["x"] * 900, "short": ["x"] * 10})
        + log_rows({"flood": ["x"]}) * 900
    )
    chunked = chunks.chunk_logs(
        create_dataframe(spark, "log_lines", rows), chunk_lines=50
    )
    sizes_df = chunked.lines.groupBy(*chunks.CHUNK_KEYS).count()
    assert sizes_df.agg(F.max("count"), F.sum("count")).first() == (50, 911)


@pytest.fixture(scope="module")
def flooded(spark):
    """Return a skewed log (40,000 copies of line 2, line 5 missing) and a small duplicated log."""
    begin_line = "[INFO] rule: A, entrypoints: 3"
    done_line = "[INFO] rule: A done"
    skewed_rows = log_rows(
        {
            "flood": [
                begin_line,
                "[ERROR] code 7",
                done_line,
                done_line,
                "lost",
                begin_line[:-1] + "4",
            ]
        }
    )
    small_rows = log_rows(
        {"small": [begin_line, None, done_line, "[INFO] rule: A, issues: "]}
    )
    rows = (
        skewed_rows[:4] + skewed_rows[5:] + skewed_rows[1:2] * 39_999 + small_rows * 2
    )
    return create_dataframe(spark, "log_lines", rows).repartition(4).checkpoint()


def test_delivery_audit_counts_all_duplicates_exactly_under_skew(flooded):
    expected = [("flood", 5, 39_999, 1, 0, 0), ("small", 4, 4, 0, 1, 0)]
    assert_rows(log_audits.delivery_problems(flooded), expected)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (log_audits.missing_ranges, [("flood", 5, 5)]),
        (log_audits.error_groups, [("code #", "A", 1, 1, None, None)]),
        (log_audits.malformed_counts, [("small", 4, "issues", "", "empty", False)]),
        (
            log_audits.protocol_problems,
            [("flood", 4, "stray_done", None), ("small", 4, "stray_issues", None)],
        ),
        (runs.extract_runs, [("flood", "A", 3, 0), ("small", "A", 3, 0)]),
        (blocks.unfinished_blocks, [("flood", "flood", "A", 6, 0, None)]),
        (
            lambda df: blocks.block_lines(df).groupBy("closed").count(),
            [(True, 6), (False, 1)],
        ),
    ],
)
def test_operators_deduplicate_log_lines(flooded, operator, expected):
    assert_rows(operator(flooded), expected)


@pytest.mark.parametrize(
    "spacing", ["id", "id * 5000", "id + shiftleft(id div 25000, 40)"]
)
def test_chunks_are_balanced_regardless_of_line_order_gaps(spark, spacing):
    line_order = F.when(F.col("id") == 0, 2**62).otherwise(F.expr(spacing))
    sparse_df = spark.range(50_000).select(
        F.lit("p").alias("source_path"), line_order.alias("line_order")
    )
    dense_df = spark.range(50_000).select(F.lit("q"), "id")
    sizes_df = (
        chunks.chunk_logs(sparse_df.union(dense_df))
        .lines.groupBy(*chunks.CHUNK_KEYS)
        .count()
    )
    num_chunks, max_chunk_size = sizes_df.agg(F.count("*"), F.max("count")).first()
    assert num_chunks < 100 and max_chunk_size <= 8192


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_migration",
        *[
            "rule_runs_append",
            "rule_runs_resume",
            "rule_results_upsert",
            "rule_summary",
        ],
        *["project_summary", "top_projects_per_rule", "issue_rollup", "rule_durations"],
        *["rule_result_changes", "rule_baseline_comparison", "issue_count_outliers"],
        *[
            "analysis_coverage",
            "issue_density",
            "approx_rule_quantiles",
            "stream_rule_runs",
        ],
    ],
)
def test_run_queries_raise_on_malformed_count_even_with_empty_result(
    spark, tmp_path, name
):
    data_dir = write_tables(
        tmp_path, {"log_lines": log_rows({"p.log": INVALID_CASES["unclosed"]})}
    )
    with pytest.raises(PySparkException, match="Malformed count in p.log"):
        discover_queries()[name](spark, data_dir).collect()
