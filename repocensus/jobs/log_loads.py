"""Load analyzer logs into the warehouse's run table.

Loads are append-only, so loading the same logs twice duplicates their runs. For an incremental
load that tracks its progress, see :mod:`repocensus.jobs.backlog`.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.functions.log_patterns import has_rule_prefix
from repocensus.operators.runs import extract_runs, extract_runs_and_errors
from repocensus.scratch import checkpoint_eagerly, staged
from repocensus.sinks.text import write_file_list
from repocensus.sinks.warehouse import (
    DEFAULT_FORMAT,
    append_to_table,
    ensure_table,
    to_run_table_rows,
)
from repocensus.sources.files import scan_files
from repocensus.sources.scans import (
    MaterializedScan,
    as_log_lines,
    materialize_numbered_scan,
)

BAD_COUNT_STATUS = "bad count"


def materialize_rule_lines(scanned: DataFrame) -> MaterializedScan:
    """Decode log files once, keeping only the lines that have a rule prefix."""
    return materialize_numbered_scan(
        as_log_lines(scanned), has_rule_prefix(F.col("line"))
    )


def append_runs(
    log_lines: DataFrame,
    table: str,
    *,
    location: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Append the runs of the logs to ``table``. A malformed count fails and appends nothing."""
    rows = to_run_table_rows(extract_runs(log_lines))
    append_to_table(rows, table, location=location, table_format=table_format)


def load_logs(
    spark: SparkSession,
    glob: str,
    table: str,
    *,
    location: str | None = None,
    table_format: str = DEFAULT_FORMAT,
    unreadable: str | None = None,
) -> DataFrame:
    """Call :func:`append_runs` on the log files matching ``glob``, each named after its project.

    Runs completed before the corrupt part of a file are kept. Unreadable files are returned, and
    listed at the path ``unreadable`` if given, or else appended to ``<table>_unreadable``.
    """
    logs = materialize_rule_lines(scan_files(spark, glob))
    if unreadable:
        write_file_list(logs.unreadable, unreadable)
    elif not logs.unreadable.isEmpty():
        append_to_table(
            logs.unreadable,
            re.sub("(?=`?$)", "_unreadable", table, count=1),
            location=location and f"{location.rstrip('/')}_unreadable",
            table_format=table_format,
        )
    append_runs(logs.rows, table, location=location, table_format=table_format)
    return logs.unreadable


def load_with_quarantine(
    scanned: DataFrame,
    table: str,
    quarantine: str,
    *,
    location: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Append the runs of a scan's valid files, so that one bad file does not fail the load.

    A file that is missing, corrupt or has a malformed count adds no runs, and is listed with its
    ``reason`` under ``quarantine``. Returns the accepted runs with their file and first line.
    """
    logs = materialize_rule_lines(scanned)
    runs_and_errors = checkpoint_eagerly(extract_runs_and_errors(logs.rows))
    error_message = F.format_string(
        "Malformed count at line %s", F.min("malformed_line")
    )
    malformed_files = (
        runs_and_errors.filter(F.col("malformed_line").isNotNull())
        .groupBy("source_path")
        .agg(F.lit(BAD_COUNT_STATUS), error_message)
    )
    rejected = staged(
        logs.unreadable.union(malformed_files).toDF("source_path", "reason", "error")
    )
    write_file_list(rejected, quarantine)
    accepted = checkpoint_eagerly(
        runs_and_errors.drop("malformed_line").join(rejected, "source_path", "anti")
    )
    rows = to_run_table_rows(accepted)
    ensure_table(
        rows.sparkSession,
        table,
        rows.schema,
        location=location,
        table_format=table_format,
    )
    rows.write.insertInto(table)
    return accepted
