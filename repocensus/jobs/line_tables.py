"""Consolidate the lines of many small files into one table, so later jobs need not open them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repocensus import storage
from repocensus.distributed.skew import spread_join
from repocensus.scratch import staged
from repocensus.sinks.commits import CommitFolder
from repocensus.sinks.tables import write_table
from repocensus.sources.files import match_files, scan_matches
from repocensus.sources.scans import (
    as_listing_lines,
    as_log_lines,
    is_line,
    materialize_numbered_scan,
)
from repocensus.sources.tables import SCHEMAS, read_table, table_path

_UNREADABLE_SCHEMA = "source_path string, status string, error string"


def write_scan(scanned: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write a scan in one pass, and return the stored lines and per-file status rows.

    Lines go to ``<output>/kind=line``. The files themselves are listed, with any error, in the
    partitions ``kind=sound``, ``kind=damaged`` and ``kind=missing``.
    """
    kind = F.when(is_line(), "line").otherwise(F.col("status"))
    stored = write_table(
        scanned.withColumn("kind", kind), output, partition_by=["kind"]
    )
    is_line_row = F.col("kind") == "line"
    return (
        stored.filter(is_line_row).drop("kind", "status", "error"),
        stored.filter(~is_line_row).drop("kind", "line"),
    )


def ingest_listings(spark: SparkSession, glob: str, data_dir: str) -> DataFrame:
    """Append new listing files to ``listing_lines``, timestamped with their modification time.

    See :func:`ingest_files`.
    """
    return ingest_files(match_files(spark, glob), data_dir, "listing_lines")


def ingest_logs(spark: SparkSession, glob: str, data_dir: str) -> DataFrame:
    """Append new log files to ``log_lines``, timestamped with their modification time.

    All lines of a log share that timestamp, so their runs show a duration of 0. See
    :func:`ingest_files`.
    """
    return ingest_files(match_files(spark, glob), data_dir, "log_lines")


def ingest_files(
    files: DataFrame, data_dir: str, table: str, *, root: str = ""
) -> DataFrame:
    """Append the readable ``files`` whose paths are not yet in the line table.

    Paths are stored without the ``root`` prefix. Unreadable files add no lines. They are returned,
    and recorded once in the table ``<table>_unreadable``; a later call retries them.

    Calls are idempotent, even after an interruption. New rows are committed to a staging directory,
    then moved into the table file by file. Each call first completes the previous call's move.
    """
    spark = files.sparkSession
    loads = CommitFolder(spark, f"{data_dir}/_loads/{table}")
    targets = {
        name: table_path(data_dir, name) for name in (table, f"{table}_unreadable")
    }
    _publish_last_load(loads, targets)

    stored_path = F.substr("source_path", F.lit(len(root) + 1))
    loaded_paths = read_table(spark, data_dir, table).select(
        F.col("source_path").alias("loaded")
    )
    new_files = staged(
        files.join(loaded_paths.distinct(), stored_path == F.col("loaded"), "anti")
    )
    scanned = scan_matches(new_files, salvage=False).withColumn(
        "source_path", stored_path
    )
    materialized = materialize_numbered_scan(
        _CONVERTERS_BY_TABLE[table](scanned), is_line()
    )
    unreadable = staged(materialized.unreadable)
    valid_lines = spread_join(materialized.rows, unreadable, ["source_path"], "anti")
    outputs = [
        valid_lines.to(StructType.fromDDL(SCHEMAS[table])),
        unreadable.subtract(read_unreadable(spark, data_dir, table)),
    ]
    with loads.commit() as commit:
        for name, df in zip(targets, outputs):
            if not df.isEmpty():
                commit.write(name, df)
    _publish_last_load(loads, targets)
    return unreadable


def read_unreadable(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return ``source_path, status, error`` for every file that failed to load into ``table``."""
    return spark.read.schema(_UNREADABLE_SCHEMA).parquet(
        table_path(data_dir, f"{table}_unreadable")
    )


def _publish_last_load(loads: CommitFolder, targets: dict[str, str]) -> None:
    spark, last_commit = loads.spark, loads.latest()
    for name, target in targets.items():
        if not storage.exists(spark, target):
            storage.make_folder(spark, target)
        for file in (
            storage.list_names(spark, last_commit.path(name)) if last_commit else []
        ):
            if file.startswith("part-"):
                storage.rename(
                    spark, f"{last_commit.path(name)}/{file}", f"{target}/{file}"
                )


def _as_timed_log_lines(scanned: DataFrame) -> DataFrame:
    timestamps = dict.fromkeys(["logged_at", "received_at"], F.col("modified_at"))
    return as_log_lines(scanned.withColumns(timestamps))


_CONVERTERS_BY_TABLE = {
    "listing_lines": as_listing_lines,
    "log_lines": _as_timed_log_lines,
}
