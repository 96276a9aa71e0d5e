"""Hourly counts of log lines and active logs per level, exact with late and duplicate lines.

A duplicate can arrive after any delay, so deduplication has to track every line. Instead of one
entry per line in Spark's state store, each commit writes bitmaps to its ``seen`` table, one bit
per line. Duplicates set the same bit again. A batch recomputes only the hours that it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repocensus.functions.log_patterns import log_level
from repocensus.functions.times import hour_start
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.streaming.publishing import COMPACT_EVERY, start_publishing

# A batch that affects more hours than this is treated as a backfill and recomputes all hours.
MAX_NAMED_HOURS = 500

_BITMAP_KEYS = ["hour_start", "log_level", "source_path", "word"]
_BITMAP_SCHEMA = "hour_start timestamp_ntz, log_level string, source_path string, word bigint, bits bigint"
_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, log_level string, line_count bigint, log_count bigint"
)


def start_hourly_levels(
    log_lines: DataFrame,
    output: str,
    *,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Publish the ``counts`` table after each batch. Lines without a timestamp are dropped."""
    line_order = F.col("line_order")
    line_bitmaps = log_lines.filter(F.col("logged_at").isNotNull()).select(
        hour_start(F.col("logged_at")).alias("hour_start"),
        log_level(F.col("line")).alias("log_level"),
        "source_path",
        F.shiftright(line_order, 6).alias("word"),
        F.expr("shiftleft(1L, int(line_order & 63))").alias("bits"),
    )
    return start_publishing(
        line_bitmaps,
        output,
        _publish_batch,
        interval=interval,
        compact_every=compact_every,
    )


def read_hourly_levels(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published ``hour_start, log_level, line_count, log_count`` rows."""
    return CommitFolder(spark, output).read_latest("counts", _COUNTS_SCHEMA)


def _publish_batch(marks: DataFrame, commit: Commit, folder: CommitFolder) -> None:
    previous_bitmaps = folder.read_all("seen", _BITMAP_SCHEMA)
    if commit.is_compacted:
        all_bitmaps = commit.write(
            "seen", _merge_bitmaps(previous_bitmaps.union(marks)).orderBy(*_BITMAP_KEYS)
        )
    else:
        marks = commit.write(
            "seen", _merge_bitmaps(marks).sortWithinPartitions("hour_start")
        )
        all_bitmaps = previous_bitmaps.union(marks)

    is_affected_hour = _build_hour_filter(marks)
    updated_counts = (
        _merge_bitmaps(all_bitmaps.filter(is_affected_hour))
        .groupBy("hour_start", "log_level")
        .agg(F.sum(F.bit_count("bits")), F.count_distinct("source_path"))
    )
    unchanged_counts = folder.read_latest("counts", _COUNTS_SCHEMA).filter(
        ~is_affected_hour
    )
    commit.write("counts", unchanged_counts.union(updated_counts))


def _merge_bitmaps(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*_BITMAP_KEYS).agg(F.bit_or("bits").alias("bits"))


def _build_hour_filter(marks: DataFrame) -> Column:
    """Build a filter for the hours in ``marks``, simple enough for Parquet predicate pushdown."""
    hour = F.col("hour_start")
    hours = (
        marks.select(hour)
        .distinct()
        .select(hour.cast("string"))
        .take(MAX_NAMED_HOURS + 1)
    )
    if len(hours) > MAX_NAMED_HOURS:
        return F.lit(True)
    literals = ", ".join(f"TIMESTAMP_NTZ '{timestamp}'" for (timestamp,) in hours)
    return F.expr(f"hour_start IN ({literals})") if hours else F.lit(False)
