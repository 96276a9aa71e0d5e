"""Extract *runs* from logs: one row per completed rule block.

A run takes its project, rule and entry points from the block's opening line, and its issue count
from the block's last issues line, defaulting to 0. Rule IDs on later lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.functions.times import elapsed_millis
from repocensus.operators.blocks import track_blocks
from repocensus.operators.chunks import CHUNK_LINES

RUN_VALUE_COLUMNS = ["project_name", "rule_id", "entry_point_count", "issue_count"]
RUN_WITH_LOCATION_SCHEMA = (
    "source_path string, begin_line bigint, "
    "project_name string, rule_id string, entry_point_count bigint, issue_count bigint"
)


def extract_runs_with_location(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return each run's ``source_path`` and ``begin_line``, followed by its ``RUN_VALUE_COLUMNS``.

    Evaluating the result raises an error if a block uses a malformed count, even if a later line
    overwrites that count or the block never closes.
    """
    return require_valid_counts(
        extract_runs_and_errors(log_lines, chunk_lines=chunk_lines)
    )


def extract_runs(log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Select ``RUN_VALUE_COLUMNS`` from :func:`extract_runs_with_location`, keeping duplicates."""
    return extract_runs_with_location(log_lines, chunk_lines=chunk_lines).select(
        *RUN_VALUE_COLUMNS
    )


def extract_runs_with_history(log_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Union the output of :func:`extract_runs` with all rows from earlier loads."""
    return extract_runs(log_lines).unionByName(history)


def timed_runs(log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Return the rows of :func:`extract_runs_with_location` with ``block_no`` and ``duration_ms``.

    The duration is null when it cannot be derived from the timestamps.
    """
    tracked_lines = track_blocks(
        log_lines, from_opener=["project_name", "logged_at"], chunk_lines=chunk_lines
    )
    duration = elapsed_millis(F.col("opener.logged_at"), F.col("logged_at"))
    runs_and_errors = _select_runs_and_errors(
        tracked_lines, F.col("block_no"), duration.alias("duration_ms")
    )
    return require_valid_counts(runs_and_errors)


def extract_runs_and_errors(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Extract runs like :func:`extract_runs_with_location`, but return errors instead of raising.

    This lets callers quarantine bad logs. A row is a run if its ``malformed_line`` is null.
    Otherwise it reports the position of a malformed count that a block uses.
    """
    return _select_runs_and_errors(
        track_blocks(log_lines, from_opener=["project_name"], chunk_lines=chunk_lines)
    )


def require_valid_counts(runs_and_errors: DataFrame) -> DataFrame:
    """Return the runs in ``runs_and_errors``, raising on evaluation if any count is malformed."""
    message = F.format_string(
        "Malformed count in %s at line %s", "source_path", "malformed_line"
    )
    # Validate in a filter so that column pruning cannot remove the check.
    check = F.when(
        F.col("malformed_line").isNotNull(), F.raise_error(message)
    ).otherwise(True)
    return runs_and_errors.filter(check).drop("malformed_line")


def is_run_or_error() -> Column:
    """Return true for tracked lines that end a run or contain a malformed count used by a block."""
    return (F.col("inside") & F.col("is_done")) | _uses_malformed_count()


def run_or_error_columns() -> list[Column]:
    """Return ``begin_line``, ``RUN_VALUE_COLUMNS`` and ``malformed_line`` for a run or error."""
    begin_line = F.col("opener.line_order")
    last_issues = F.coalesce("issues", "earlier_issues")
    issue_count = F.when(
        last_issues["line_order"] > begin_line, last_issues["count"]
    ).otherwise(0)
    return [
        begin_line.alias("begin_line"),
        F.col("opener.project_name"),
        F.col("opener.rule_id"),
        F.col("opener.count").alias("entry_point_count"),
        issue_count.alias("issue_count"),
        F.when(_uses_malformed_count(), F.col("line_order")).alias("malformed_line"),
    ]


def _select_runs_and_errors(
    tracked_lines: DataFrame, *extra_columns: Column
) -> DataFrame:
    return tracked_lines.filter(is_run_or_error()).select(
        "source_path", *run_or_error_columns(), *extra_columns
    )


def _uses_malformed_count() -> Column:
    """Check for a malformed entry point count on an opening line or issue count inside a block."""
    is_malformed_begin, is_malformed_issues = (
        F.isnotnull(column) & F.isnull(f"{column}.count")
        for column in ("begin", "issues")
    )
    return F.when(F.col("inside"), is_malformed_issues).otherwise(is_malformed_begin)
