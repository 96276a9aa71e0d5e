"""Split long logs into chunks, so that ordered processing never puts a huge log in one task."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK_KEYS = ["source_path", "chunk"]
# Logs with more rows than this are split into chunks.
CHUNK_LINES = 16_384
# Target chunk size: Spark's window functions are fastest on partitions of up to this many rows.
_PREFERRED_WIDTH = 4096
# Up to this many of the longest logs are selected by path. If the limit is reached and even the
# shortest has too many chunks for one task, there may be others like it, so all logs are split.
MAX_NAMED_LOGS = 1000
MAX_CHUNKS_PER_TASK = 128
# For logs with gaps in line_order, the chunk width is scaled by one of these multipliers until the
# average chunk reaches the minimum fill ratio.
_WIDTH_MULTIPLIERS = [4.0**power for power in range(32)]
_MIN_FILL_RATIO = 0.25


@dataclass(frozen=True)
class ChunkedLogs:
    """Log lines with a ``chunk`` number that increases with ``line_order``.

    ``copies`` is the number of occurrences a row represents. A line can still have several rows.
    """

    lines: DataFrame
    """All lines."""
    long_lines: DataFrame | None
    """The lines of logs that may have more than one chunk, or None if there are no such logs."""


def chunk_logs(
    log_lines: DataFrame, chunk_lines: int = CHUNK_LINES, *, where: Column | None = None
) -> ChunkedLogs:
    """Split logs with more than ``chunk_lines`` rows into chunks, and filter lines by ``where``.

    Log statistics are collected in one pass without reading the text; only long, sparse logs need
    a second. Chunk size grows with the square root of the longest log's row count, limiting both
    lines per chunk and chunks per log: a trillion lines give a million of each.
    The statistics only affect partitioning, never results.
    """
    longest_logs = _find_longest_logs(log_lines, chunk_lines)
    lines = log_lines if where is None else log_lines.filter(where)
    unchunked = lines.withColumns(
        {"copies": F.lit(1).cast("bigint"), "chunk": F.lit(0)}
    )
    if not longest_logs:
        return ChunkedLogs(unchunked, None)

    if (
        len(longest_logs) == MAX_NAMED_LOGS
        and longest_logs[-1].size > chunk_lines * MAX_CHUNKS_PER_TASK
    ):
        is_long = F.lit(True)
    else:
        is_long = F.col("source_path").isin([log.source_path for log in longest_logs])
    rows_per_chunk = max(
        min(chunk_lines, _PREFERRED_WIDTH), math.isqrt(longest_logs[0].size)
    )
    chunk = F.floor(
        F.col("line_order") / _chunk_width(log_lines, longest_logs, rows_per_chunk)
    )
    long_lines = _aggregate_duplicates(lines.filter(is_long)).withColumn("chunk", chunk)
    return ChunkedLogs(unchunked.filter(~is_long).unionByName(long_lines), long_lines)


def _find_longest_logs(log_lines: DataFrame, min_size: int) -> list[Row]:
    """Return the row count (``size``) and ``line_order`` range (``span``) of the longest logs."""
    span = F.max("line_order").cast("double") - F.min("line_order")
    log_stats = log_lines.groupBy("source_path").agg(
        F.count("*").alias("size"), span.alias("span")
    )
    return (
        log_stats.filter(F.col("size") > min_size)
        .orderBy(F.desc("size"))
        .take(MAX_NAMED_LOGS)
    )


def _chunk_width(log_lines: DataFrame, logs: list[Row], rows_per_chunk: int) -> Column:
    """Return the chunk width in ``line_order`` positions, which exceeds its row count if sparse.

    A wide span does not show whether lines are far apart or in a few dense clusters. For such logs,
    estimate the non-empty chunks at every width and pick the smallest that meets the fill ratio.
    """
    path = F.col("source_path")
    line_order = F.col("line_order")
    sparse_sizes = {
        log.source_path: log.size
        for log in logs
        if log.size < _MIN_FILL_RATIO * log.span
    }
    paths_by_width = defaultdict(list)
    if sparse_sizes:
        widths = [rows_per_chunk * multiplier for multiplier in _WIDTH_MULTIPLIERS]
        count_exprs = (
            F.approx_count_distinct(F.floor(line_order / width), 0.15)
            for width in widths
        )
        chunk_counts = (
            log_lines.filter(path.isin(list(sparse_sizes)))
            .groupBy(path)
            .agg(*count_exprs)
        )
        for log_path, *counts in chunk_counts.collect():
            max_chunks = sparse_sizes[log_path] / rows_per_chunk / _MIN_FILL_RATIO
            valid_widths = (
                width for width, count in zip(widths, counts) if count <= max_chunks
            )
            paths_by_width[next(valid_widths, widths[-1])].append(log_path)
    width_overrides = (
        F.when(path.isin(paths), width) for width, paths in paths_by_width.items()
    )
    return F.coalesce(*width_overrides, F.lit(rows_per_chunk))


def _aggregate_duplicates(lines: DataFrame) -> DataFrame:
    """Pre-aggregate duplicate lines, which share a chunk and could otherwise overload one task."""
    return lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))


def chunk_lines_window() -> WindowSpec:
    """Return a window over each chunk's lines, ordered by ``line_order``."""
    return Window.partitionBy(*CHUNK_KEYS).orderBy("line_order")


def log_chunks_window() -> WindowSpec:
    """Return a window over each log's chunk summary rows, ordered by ``chunk``."""
    return Window.partitionBy("source_path").orderBy("chunk")


def is_first_occurrence(window: WindowSpec) -> Column:
    """Return true for the first row of each line, reusing a window sorted by ``line_order``."""
    return ~F.lag("line_order").over(window).eqNullSafe(F.col("line_order"))


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
