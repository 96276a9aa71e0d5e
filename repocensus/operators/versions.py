"""Treat listings and logs as versions: one file per crawl or analysis, ordered by time, then path.

A file's timestamp is the maximum over its lines, and null timestamps sort first. Window functions
here operate on one row per file, never on individual lines.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def get_listing_times(lines: DataFrame) -> DataFrame:
    """Return ``repo_id, source_path, listed_at`` for each listing."""
    return lines.groupBy("repo_id", "source_path").agg(
        F.max("listed_at").alias("listed_at")
    )


def get_log_times(log_lines: DataFrame) -> DataFrame:
    """Return ``project_name, source_path, logged_at`` for each log."""
    lines_by_log = log_lines.groupBy("project_name", "source_path")
    return lines_by_log.agg(F.max("logged_at").alias("logged_at"))


def chronological_window(partition_key: str, timestamp_col: str) -> WindowSpec:
    """Return a window over the files of each ``partition_key``, ordered oldest first."""
    return Window.partitionBy(partition_key).orderBy(timestamp_col, "source_path")


def get_latest_records(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the latest record for each key, according to ``order_by``.

    The remaining columns break ties, so merging records is order-independent and idempotent.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("last")
    )
    return latest.select(*keys, "last.*").select(*df.columns)


def pair_consecutive_files(
    files: DataFrame, partition_key: str, timestamp_col: str, *columns: str
) -> DataFrame:
    """Pair consecutive files as ``old_path, new_path``, plus ``old_`` and ``new_`` ``columns``."""
    window = chronological_window(partition_key, timestamp_col)
    column_mapping = {"path": "source_path", **{column: column for column in columns}}
    pairs = files.select(
        partition_key,
        *(
            F.lag(column).over(window).alias(f"old_{name}")
            for name, column in column_mapping.items()
        ),
        *(
            F.col(column).alias(f"new_{name}")
            for name, column in column_mapping.items()
        ),
    )
    return pairs.dropna(subset="old_path")


def unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows, each with one file's ``source_path`` and an ``is_new`` flag.

    Joining file contents on that path and grouping by the pair compares both versions in a single
    pass over the contents.
    """
    unpivoted = pairs.withColumn(
        "source_path", F.explode(F.array("old_path", "new_path"))
    )
    return unpivoted.withColumn("is_new", F.col("source_path") == F.col("new_path"))
