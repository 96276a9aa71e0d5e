"""A table of stalled analyses, exact with late and duplicate lines.

Raw lines are not stored. Each log has a few rows of state, and merging new lines into them is
idempotent and order-independent:

*sessions*
    time ranges in which every inactivity gap is shorter than the limit. A late line can add,
    extend or merge sessions, but never split one. Stalls are the gaps between sessions.
*block markers*
    the last line that unconditionally opens or closes a block, and the lines after it that do
    either, depending on the state. They determine whether the log ends inside a block.

A commit replaces the state of the :mod:`buckets <repocensus.streaming.buckets>` that its batch
affects, and records the ``clock``: the maximum event time in the stream so far.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from repocensus.distributed.skew import spread_join
from repocensus.functions import log_patterns as patterns
from repocensus.functions.times import time_bucket
from repocensus.operators.chunks import preceding_frame, cumulative_frame
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.streaming.buckets import (
    BUCKETS,
    log_bucket_id,
    read_buckets,
    write_buckets,
)
from repocensus.streaming.publishing import COMPACT_EVERY, start_publishing

STALL_THRESHOLD = timedelta(minutes=10)

_SESSION_SCHEMA = (
    "active_from timestamp_ntz, silent_from timestamp_ntz, last_line bigint"
)
_MARKER_SCHEMA = "line_order bigint, opens boolean, closes boolean"
# The gap after a session counts as a stall once the maximum event time reaches ``stalled_at``.
_STATE_SCHEMA = f"source_path string, {_SESSION_SCHEMA}, silent_until timestamp_ntz, stalled_at timestamp_ntz, {_MARKER_SCHEMA}"
_CLOCK_SCHEMA = "now timestamp_ntz"


def start_stall_watch(
    log_lines: DataFrame,
    output: str,
    *,
    limit: timedelta = STALL_THRESHOLD,
    interval: str | None = None,
    buckets: int = BUCKETS,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the stall table under ``output``. ``limit`` and ``buckets`` cannot change on restart."""
    line = F.col("line")
    parsed = log_lines.select(
        "source_path",
        "line_order",
        "logged_at",
        (patterns.begin_match(line) != "").alias("opens"),
        patterns.is_done(line).alias("closes"),
    )
    return start_publishing(
        parsed,
        output,
        partial(_publish_batch, limit=limit, buckets=buckets),
        interval=interval,
        compact_every=compact_every,
        fixed={"limit_seconds": limit.total_seconds(), "buckets": buckets},
    )


def read_stalls(spark: SparkSession, output: str) -> DataFrame:
    """Return ``source_path, silent_from, silent_until, last_line`` for each gap of at least the limit.

    ``silent_until`` is null if the stall is ongoing: the log ends inside a block, and the stream's
    event time has since advanced by at least the limit. ``last_line`` is the last line logged at
    ``silent_from``.
    """
    folder = CommitFolder(spark, output)
    state = read_buckets(
        spark, folder.commits(), "state", _STATE_SCHEMA, newest_only=True
    )
    stalls = state.filter(
        F.col("stalled_at") <= folder.read_latest("clock", _CLOCK_SCHEMA).scalar()
    )
    return stalls.select("source_path", "silent_from", "silent_until", "last_line")


def _publish_batch(
    batch: DataFrame,
    commit: Commit,
    folder: CommitFolder,
    limit: timedelta,
    buckets: int,
) -> None:
    markers = batch.filter(F.col("opens") | F.col("closes")).drop("logged_at")
    batch_state = commit.write(
        "arrived", _to_state_rows(_build_window_sessions(batch, limit), markers)
    )
    affected_buckets = {
        bucket
        for (bucket,) in batch_state.select(log_bucket_id(buckets)).distinct().collect()
    }
    buckets_to_read = None if commit.is_compacted else affected_buckets
    previous_state = read_buckets(
        folder.spark,
        folder.commits(),
        "state",
        _STATE_SCHEMA,
        buckets_to_read,
        newest_only=True,
    )
    state = previous_state.union(batch_state)

    markers = commit.write(
        "marks", _compact_block_markers(state.dropna(subset="line_order"))
    )
    sessions = _with_inactivity_gaps(
        _merge_sessions(state.dropna(subset="silent_from"), limit), markers, limit
    )
    write_buckets(commit, "state", _to_state_rows(sessions, markers), buckets)
    event_times = folder.read_latest("clock", _CLOCK_SCHEMA).union(
        batch_state.select("silent_from")
    )
    commit.write("clock", event_times.agg(F.max("now").alias("now")))


def _to_state_rows(sessions: DataFrame, markers: DataFrame) -> DataFrame:
    return sessions.unionByName(markers, allowMissingColumns=True).to(
        StructType.fromDDL(_STATE_SCHEMA)
    )


def _build_window_sessions(lines: DataFrame, limit: timedelta) -> DataFrame:
    """Build one session per log and ``limit``-long tumbling window, which is too short to contain a stall."""
    event_time = F.col("logged_at")
    events = lines.dropna(subset="logged_at").withColumns(
        {
            "active_from": event_time,
            "silent_from": event_time,
            "last_line": F.col("line_order"),
        }
    )
    return _aggregate_sessions(events, time_bucket(event_time, limit))


def _merge_sessions(sessions: DataFrame, limit: timedelta) -> DataFrame:
    """Merge sessions that are less than ``limit`` apart. A log has at most two per tumbling window."""
    window = Window.partitionBy("source_path").orderBy("active_from", "silent_from")
    is_session_start = (
        F.col("active_from")
        >= F.max("silent_from").over(preceding_frame(window)) + limit
    )
    flagged = sessions.withColumn("is_first", is_session_start)
    numbered = flagged.withColumn(
        "burst_no", F.count_if("is_first").over(cumulative_frame(window))
    )
    return _aggregate_sessions(numbered, F.col("burst_no"))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    session_bounds = sessions.groupBy("source_path", group_key.alias("group")).agg(
        F.min("active_from").alias("active_from"),
        F.max(F.struct("silent_from", "last_line")).alias("end"),
    )
    return session_bounds.select("source_path", "active_from", "end.*")


def _compact_block_markers(markers: DataFrame) -> DataFrame:
    """Keep each log's last marker that only opens or only closes, and the distinct markers after it."""
    line_order = F.col("line_order")
    is_unconditional = F.col("opens") != F.col("closes")
    anchors = markers.groupBy("source_path").agg(
        F.max(F.when(is_unconditional, line_order)).alias("anchor")
    )
    return (
        spread_join(markers, anchors, ["source_path"])
        .filter(F.isnull("anchor") | (line_order >= F.col("anchor")))
        .select("source_path", "line_order", "opens", "closes")
        .distinct()
    )


def _with_inactivity_gaps(
    sessions: DataFrame, markers: DataFrame, limit: timedelta
) -> DataFrame:
    """Add ``silent_until`` and ``stalled_at`` to each session.

    A log ends inside a block if an odd number of its compacted markers can open one.
    """
    log_status = markers.groupBy("source_path").agg(
        (F.count_if("opens") % 2 == 1).alias("unfinished")
    )
    window = Window.partitionBy("source_path").orderBy("active_from")
    is_stall = F.isnotnull("silent_until") | F.col("unfinished")
    return (
        sessions.join(log_status, "source_path", "left")
        .withColumn("silent_until", F.lead("active_from").over(window))
        .withColumn("stalled_at", F.when(is_stall, F.col("silent_from") + limit))
    )
