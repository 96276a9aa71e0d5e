"""A *scan* is a DataFrame holding the lines and read status of a set of files, read in one pass.

``source_path``, ``source_name``, ``modified_at``
    source file metadata; ``source_name`` is the exact base name
``range_start``
    0, or the starting byte offset of the range if the file is split across tasks
``line_order``
    the position of the line, counted from ``range_start + 1``
``line``
    the text without its line terminator
``status``, ``error``
    null on line rows

Each file or range ends with a status row that has a null ``line``, the position of its last line
and a ``status`` of ``sound``, ``damaged`` or ``missing``. Since null lines match nothing, a scan can
be passed directly to an operator, and one pass yields both the result and the list of skipped files.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repocensus.functions.paths import base_name
from repocensus.scratch import staged
from repocensus.sources.decoding import READ_ERRORS

SOUND = "sound"
DAMAGED = "damaged"
MISSING = "missing"

_FILE_COLUMNS = ["source_path", "modified_at", "range_start"]
_BLOCK_SCHEMA = (
    "source_path string, modified_at timestamp_ntz, range_start bigint, "
    "lines_before bigint, lines array<string>, status string, error string"
)
_BATCH_CHARS = 4 << 20
_MAX_LOGGED_FILES = 10

logger = logging.getLogger(__name__)

TextReader = Callable[[dict], Iterator[str]]


class MaterializedScan(NamedTuple):
    """The retained rows and the unreadable files of a materialized scan."""

    rows: DataFrame
    unreadable: DataFrame


def scan(files_df: DataFrame, read: TextReader) -> DataFrame:
    """Scan ``files_df``, calling ``read`` on each row to get its text as blocks of whole lines."""
    blocks_df = files_df.mapInArrow(partial(_read_batches, read=read), _BLOCK_SCHEMA)
    return (
        blocks_df.withColumn("source_name", base_name(F.col("source_path")))
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .select(
            "source_path",
            "source_name",
            "modified_at",
            "range_start",
            (F.col("lines_before") + F.coalesce(F.col("index") + 1, F.lit(0))).alias(
                "line_order"
            ),
            "line",
            "status",
            "error",
        )
    )


def is_line() -> Column:
    """Return a predicate that is true for line rows and false for status rows."""
    return F.col("status").isNull()


def is_unreadable() -> Column:
    """Return a predicate that is true for status rows of damaged or missing files, else false."""
    return ~is_line() & (F.col("status") != SOUND)


def as_listing_lines(scanned: DataFrame) -> DataFrame:
    """Rename scan columns to match ``listing_lines``, using the file name as the repository ID."""
    return scanned.withColumnsRenamed(
        {"source_name": "repo_id", "modified_at": "listed_at"}
    )


def as_log_lines(scanned: DataFrame) -> DataFrame:
    """Rename scan columns to match ``log_lines``, using the file name as the project name."""
    return scanned.withColumnRenamed("source_name", "project_name").drop("modified_at")


def get_unreadable_files(scanned: DataFrame) -> DataFrame:
    """Return one ``source_path, status, error`` row per damaged or missing file."""
    failures_by_file = scanned.filter(is_unreadable()).groupBy("source_path")
    failures_df = failures_by_file.agg(
        F.min(F.struct("status", "error")).alias("failure")
    )
    return failures_df.select("source_path", "failure.*")


def require_readable(scanned: DataFrame) -> DataFrame:
    """Return the line rows of a scan. Evaluating the result fails if any file is unreadable."""
    message = F.format_string("Cannot read %s: %s", "source_path", "error")
    return scanned.filter(
        F.when(is_unreadable(), F.raise_error(message)).otherwise(is_line())
    )


def materialize_scan(
    scanned: DataFrame, predicate: Column | None = None
) -> MaterializedScan:
    """Read the files once, materializing only the failures and the rows that match ``predicate``.

    ``scanned`` may already be aggregated, as long as ``status`` and ``error`` were grouping keys.
    The first few failures are logged as warnings; the caller is responsible for saving the full list.
    """
    staged_df = staged(
        scanned if predicate is None else scanned.filter(predicate | is_unreadable())
    )
    failures = (
        staged_df.filter(is_unreadable())
        .orderBy("source_path")
        .take(_MAX_LOGGED_FILES + 1)
    )
    for failure in failures[:_MAX_LOGGED_FILES]:
        logger.warning(
            "%s is %s: %s", failure.source_path, failure.status, failure.error
        )
    if len(failures) > _MAX_LOGGED_FILES:
        logger.warning("More files are unreadable than are logged here")
    return MaterializedScan(
        staged_df.filter(~is_unreadable()), get_unreadable_files(staged_df)
    )


def materialize_numbered_scan(
    scanned: DataFrame, predicate: Column
) -> MaterializedScan:
    """Like :func:`materialize_scan`, but drop status rows and number the lines per file.

    ``line_order`` becomes the absolute line number, even for files split across tasks.
    """
    df, unreadable_df = materialize_scan(scanned, predicate | ~is_line())
    start = F.col("range_start")
    line_order = F.col("line_order")
    lines_df = df.filter(is_line())
    if not df.filter(start > 0).isEmpty():
        file_window = Window.partitionBy("source_path").orderBy(start)
        shift = (F.sum(line_order - start).over(file_window) - line_order).alias(
            "shift"
        )
        shifts_df = staged(
            df.filter(~is_line()).select("source_path", start, shift).filter(start > 0)
        )
        joined_df = lines_df.join(
            shifts_df, ["source_path", "range_start"], "left"
        ).fillna({"shift": 0})
        lines_df = joined_df.withColumn("line_order", line_order + F.col("shift")).drop(
            "shift"
        )
    return MaterializedScan(lines_df, unreadable_df)


def _read_batches(
    batches: Iterator[pa.RecordBatch], read: TextReader
) -> Iterator[pa.RecordBatch]:
    """Read files into size-bounded batches, combining small files and splitting large ones."""
    for batch in batches:
        blocks, char_count = [], 0
        for file_index, file in enumerate(
            batch.drop_columns("modified_at").to_pylist()
        ):
            for lines_before, text, status, error in _read_blocks(file, read):
                blocks.append((file_index, lines_before, text, status, error))
                char_count += len(text or "")
                if char_count >= _BATCH_CHARS:
                    yield _to_arrow(batch, blocks)
                    blocks, char_count = [], 0
        if blocks:
            yield _to_arrow(batch, blocks)


def _read_blocks(file: dict, read: TextReader) -> Iterator[tuple]:
    position = file["range_start"]
    try:
        for text in read(file):
            yield position, text, None, None
            position += text.count("\n") + 1
    except FileNotFoundError:
        yield position, None, MISSING, "The file is gone"
    except READ_ERRORS as error:
        yield position, None, DAMAGED, f"{type(error).__name__}: {error}"
    else:
        yield position, None, SOUND, None


def _to_arrow(file_batch: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    file_indices, lines_before, texts, statuses, errors = zip(*blocks)
    return (
        file_batch.select(_FILE_COLUMNS)
        .take(pa.array(file_indices))
        .append_column("lines_before", pa.array(lines_before, pa.int64()))
        .append_column("lines", pc.split_pattern(pa.array(texts, pa.string()), "\n"))
        .append_column("status", pa.array(statuses, pa.string()))
        .append_column("error", pa.array(errors, pa.string()))
    )
