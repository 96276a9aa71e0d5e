"""Resumable loading of a large log backlog across multiple commits.

Each commit atomically writes the runs from a batch of complete logs and a manifest of those logs,
including any without runs. A restart can therefore neither lose nor duplicate a run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.distributed.ranking import add_running_totals
from repocensus.distributed.skew import spread_join
from repocensus.functions.log_patterns import has_rule_prefix
from repocensus.operators.runs import (
    RUN_WITH_LOCATION_SCHEMA,
    extract_runs_with_location,
)
from repocensus.scratch import checkpoint_eagerly, staged
from repocensus.sinks.commits import CommitFolder


def load_backlog(
    log_lines: DataFrame, root: str, *, commits: int = 8, stop_after: int | None = None
) -> int:
    """Load the logs not yet in ``root``, in up to ``commits`` batches of similar size.

    ``stop_after`` limits the number of commits in this call, to fit a load into a time window.
    Returns the number of commits made, which is 0 once the backlog is fully loaded.
    """
    commit_folder = CommitFolder(log_lines.sparkSession, root)
    loaded_logs = read_loaded_logs(commit_folder.spark, root)
    line_counts = log_lines.groupBy("source_path").agg(F.count("*").alias("lines"))
    pending_logs = checkpoint_eagerly(
        line_counts.join(loaded_logs, "source_path", "anti")
    )
    path_ranges = _split_path_ranges(pending_logs, commits)[:stop_after]
    for first_path, last_path in path_ranges:
        in_range = F.col("source_path").between(first_path, last_path)
        with commit_folder.commit() as commit:
            pending_lines = _exclude_logs(
                log_lines.filter(in_range), loaded_logs.filter(in_range)
            )
            commit.write("runs", extract_runs_with_location(pending_lines))
            commit.write("logs", pending_logs.filter(in_range).select("source_path"))
    return len(path_ranges)


def read_loaded_logs(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``source_path`` of every committed log."""
    return CommitFolder(spark, root).read_all("logs", "source_path string")


def read_loaded_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return all committed runs, with their source log and first line."""
    return CommitFolder(spark, root).read_all("runs", RUN_WITH_LOCATION_SCHEMA)


def _exclude_logs(log_lines: DataFrame, loaded_logs: DataFrame) -> DataFrame:
    """Drop lines of loaded logs, skipping the anti join in the common case that there are none."""
    if loaded_logs.isEmpty():
        return log_lines
    pending_lines = spread_join(log_lines, loaded_logs, ["source_path"], "anti")
    return staged(pending_lines.filter(has_rule_prefix(F.col("line"))))


def _split_path_ranges(
    pending_logs: DataFrame, max_ranges: int
) -> list[tuple[str, str]]:
    """Split pending logs into path ranges, so each batch can skip most of the table's files.

    Two or more logs yield at least two ranges if ``max_ranges`` allows, however large the last
    log is.
    """
    queued_df = pending_logs.withColumn("queued", F.lit(True))
    lines_before = F.col("running_weight") - F.col("lines")
    is_last_of_multiple = (lines_before > 0) & (
        F.col("running_weight") == F.col("group_weight")
    )
    range_index = F.floor(lines_before * max_ranges / F.col("group_weight"))
    ranges_df = (
        add_running_totals(queued_df, ["queued"], "source_path", F.col("lines"))
        .groupBy(
            F.greatest(
                range_index, F.when(is_last_of_multiple, min(1, max_ranges - 1))
            ).alias("step")
        )
        .agg(F.min("source_path"), F.max("source_path"))
    )
    return sorted(ranges_df.drop("step").collect())
