"""Log quality checks that report malformed, silently ignored or missing data without raising."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repocensus.functions import log_patterns as patterns
from repocensus.operators.blocks import in_block, track_blocks
from repocensus.operators.chunks import (
    CHUNK_KEYS,
    CHUNK_LINES,
    chunk_logs,
    preceding_frame,
    is_first_occurrence,
)

OUTSIDE_BLOCKS = "(none)"

_LINE_KEYS = ["source_path", "line_order"]


def malformed_counts(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return each ``empty`` or ``overflow`` count, flagged as ``fatal`` if it would fail a load."""
    is_in_block = F.col("inside")
    digits = F.col("digits")
    stacked_counts = F.stack(
        F.lit(2),
        *(F.lit("entrypoints"), F.col("entry_digits"), ~is_in_block),
        *(F.lit("issues"), F.col("issue_digits"), is_in_block),
    )
    problem = F.when(digits == "", "empty").otherwise("overflow")
    return (
        track_blocks(log_lines, chunk_lines=chunk_lines)
        .select(
            "source_path", "line_order", stacked_counts.alias("kind", "digits", "fatal")
        )
        .filter(patterns.is_malformed_count(digits))
        .select(
            "source_path",
            "line_order",
            "kind",
            "digits",
            problem.alias("problem"),
            "fatal",
        )
    )


def protocol_problems(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return the rule lines that a load ignores, overwrites or attributes to another rule."""
    is_in_block = F.col("inside")
    open_rule_id = F.col("opener.rule_id")
    is_begin = F.col("entry_digits").isNotNull()
    is_issues = F.col("issue_digits").isNotNull()
    prev_issues_line = F.col("earlier_issues.line_order")
    problem_conditions = {
        "ignored_begin": is_in_block & is_begin,
        "stray_issues": ~is_in_block & is_issues,
        "stray_done": ~is_in_block & F.col("is_done") & ~is_begin,
        "foreign_issues": is_in_block & (F.col("issues_rule_id") != open_rule_id),
        # Detected on the overwriting line, but reported against the previous issues line.
        "overwritten_issues": is_in_block
        & is_issues
        & (prev_issues_line > F.col("opener.line_order")),
    }
    problem_labels = F.array(
        [F.when(condition, name) for name, condition in problem_conditions.items()]
    )
    overwritten_line = F.when(
        F.col("problem") == "overwritten_issues", prev_issues_line
    )
    return (
        track_blocks(log_lines, chunk_lines=chunk_lines)
        .withColumn("problem", F.explode(problem_labels))
        .filter(F.col("problem").isNotNull())
        .select(
            "source_path",
            F.coalesce(overwritten_line, "line_order").alias("line_order"),
            "problem",
            F.when(is_in_block, open_rule_id).alias("open_rule_id"),
        )
    )


def delivery_problems(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Count each log's duplicate, missing, null and late-arriving lines.

    A line is late if a line with a higher ``line_order`` was received before it.
    """
    flagged_lines = log_lines.select(
        *_LINE_KEYS, "received_at", F.isnull("line").alias("is_null")
    )
    lines = _with_following_min(flagged_lines, "received_at", chunk_lines)
    is_first = F.col("is_first")
    line_count = F.count_if(is_first)
    return lines.groupBy("source_path").agg(
        line_count.alias("line_count"),
        (F.sum("copies") - line_count).alias("repeated_rows"),
        (F.max("line_order") - F.min("line_order") - (line_count - 1)).alias(
            "missing_lines"
        ),
        F.count_if(is_first & F.col("is_null")).alias("null_lines"),
        F.count_if(is_first & (F.col("received_at") > F.col("least_below"))).alias(
            "late_lines"
        ),
    )


def missing_ranges(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return ``source_path, first_missing, last_missing`` for each gap in a log's line numbers."""
    gap_start = F.col("line_order") + 1
    gap_end = F.col("least_below") - 1
    return (
        _with_following_min(log_lines.select(_LINE_KEYS), "line_order", chunk_lines)
        .filter(gap_start <= gap_end)
        .select(
            "source_path",
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
        )
    )


def error_groups(log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Aggregate error lines by message and by the rule that was running."""
    line = F.col("line")
    parsed_lines = log_lines.withColumn("message", patterns.extract_error_message(line))
    rule_id = F.when(in_block(), F.col("opener.rule_id")).otherwise(OUTSIDE_BLOCKS)
    return (
        track_blocks(
            parsed_lines, also=patterns.is_error(line), chunk_lines=chunk_lines
        )
        .filter(F.col("message").isNotNull())
        .groupBy("message", rule_id.alias("rule_id"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("project_name").alias("project_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def _with_following_min(
    log_lines: DataFrame, column: str, chunk_lines: int
) -> DataFrame:
    """Add the minimum of ``column`` over following lines and an ``is_first`` deduplication flag."""
    chunked_logs = chunk_logs(log_lines, chunk_lines)
    desc_window = Window.partitionBy(*CHUNK_KEYS).orderBy(F.desc("line_order"))
    lines = chunked_logs.lines.withColumns(
        {
            "is_first": is_first_occurrence(desc_window),
            "least_below": F.min(column).over(preceding_frame(desc_window)),
        }
    )
    if chunked_logs.long_lines is None:
        return lines
    following_window = preceding_frame(
        Window.partitionBy("source_path").orderBy(F.desc("chunk"))
    )
    chunk_mins = chunked_logs.long_lines.groupBy(*CHUNK_KEYS).agg(
        F.min(column).alias("least")
    )
    following_mins = chunk_mins.select(
        *CHUNK_KEYS, F.min("least").over(following_window).alias("least_beyond")
    )
    joined = lines.join(following_mins.hint("shuffle_hash"), CHUNK_KEYS, "left")
    return joined.withColumn("least_below", F.least("least_below", "least_beyond"))
