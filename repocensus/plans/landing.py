"""Queries over the raw files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.functions import globs
from repocensus.functions.paths import base_name
from repocensus.jobs.line_tables import ingest_files, write_scan
from repocensus.jobs.listing_reports import write_all_reports
from repocensus.jobs.log_loads import load_with_quarantine, materialize_rule_lines
from repocensus.operators.log_audits import malformed_counts
from repocensus.scratch import create_scratch_path
from repocensus.sinks.files import unpack_files
from repocensus.sinks.warehouse import table_name_for_call
from repocensus.sources.files import match_files, scan_files
from repocensus.sources.landed import scan_landed, select_landed
from repocensus.sources.scans import SOUND, is_line
from repocensus.sources.tables import read_table, read_tables, table_path

LANDING_GLOB = "landing/listings/2025-07/b?/*"


def scan_glob(
    spark: SparkSession, data_dir: str, glob: str = LANDING_GLOB
) -> DataFrame:
    """List the raw listing files that match a glob, with their names and stored sizes."""
    return select_landed(read_table(spark, data_dir, "listing_files"), glob).select(
        "source_path",
        base_name(F.col("source_path")).alias("source_name"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )


def scan_source_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source name used in reports for each raw listing or log file."""
    files = DataFrame.union(*read_tables(spark, data_dir, "listing_files", "log_files"))
    return files.select(
        "source_path", base_name(F.col("source_path")).alias("source_name")
    )


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all valid raw listing files, without metadata."""
    return (
        scan_landed(read_table(spark, data_dir, "listing_files"))
        .filter(is_line())
        .select("line")
    )


def scan_file_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the numbered lines of valid raw listing files and record the invalid files."""
    scanned = scan_landed(read_table(spark, data_dir, "listing_files"))
    lines, _ = write_scan(scanned, output or create_scratch_path(spark))
    return lines.select(
        "source_path", F.col("line_order").alias("line_no"), "source_name", "line"
    )


def scan_skip_unreadable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all recoverable lines from the raw files and report each file's status."""
    file_tables = read_tables(spark, data_dir, "listing_files", "log_files")
    listings, logs = (
        scan_landed(files, salvage=True).withColumn("area", F.lit(area))
        for area, files in zip(["listings", "logs"], file_tables)
    )
    _, files = write_scan(listings.union(logs), output or create_scratch_path(spark))
    return files.select(
        "area",
        "source_path",
        "status",
        F.when(F.col("status") == SOUND, F.col("line_order")).alias("line_count"),
        F.col("line_order").alias("kept_lines"),
    )


def index_listing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the raw listing files into a directory and write all listing indexes from them."""
    files = read_table(spark, data_dir, "listing_files")
    root = unpack_files(files, create_scratch_path(spark, "landing"))
    missing_files_scan = scan_landed(files.filter(F.col("content").isNull()))
    scanned = scan_files(spark, f"{globs.escape(root)}/**", salvage=False)
    relative_path_scan = scanned.withColumn(
        "source_path", F.substr("source_path", F.lit(len(root) + 2))
    )
    return write_all_reports(
        relative_path_scan.union(missing_files_scan),
        output or create_scratch_path(spark),
    )


def ingest_landed_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw listings idempotently into a copy of the line table, simulating one retry."""
    output = output or create_scratch_path(spark)
    if not storage.exists(spark, target_path := table_path(output, "listing_lines")):
        staging_path = f"{storage.TemporaryFolder(spark, output).path}/copy"
        read_table(spark, data_dir, "listing_lines").write.parquet(staging_path)
        storage.rename(spark, staging_path, target_path)

    listing_files = read_table(spark, data_dir, "listing_files")
    root = unpack_files(listing_files, create_scratch_path(spark, "landing")) + "/"
    matched_files = match_files(spark, f"{globs.escape(root)}**", allow_none=True).drop(
        "modified_at"
    )
    # Only the source table has the original modification times and the full list of expected files.
    expected_files = listing_files.select(
        F.concat(F.lit(root), "source_path").alias("source_path"), "modified_at"
    )
    files = expected_files.join(matched_files, "source_path", "left").fillna(
        {"size_bytes": 0}
    )
    for _ in range(2):
        ingest_files(files, output, "listing_lines", root=root)
    return read_table(spark, output, "listing_lines")


def load_log_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw log files into a run table and quarantine those that cannot be loaded."""
    output = output or create_scratch_path(spark)
    scanned = scan_landed(read_table(spark, data_dir, "log_files"))
    with table_name_for_call(spark) as table:
        quarantine_path = f"{output}/quarantine"
        return load_with_quarantine(
            scanned, table, quarantine_path, location=f"{output}/runs"
        )


def log_count_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed counts in the raw log files and flag those that would fail a load."""
    logs = materialize_rule_lines(scan_landed(read_table(spark, data_dir, "log_files")))
    return malformed_counts(logs.rows).withColumnRenamed("line_order", "line_no")
