"""Incrementally maintained extension counts over each repository's latest listing.

Each commit stores the latest ``listings``, the ``extensions`` of the listings it added, the total
``counts`` and the text ``report``. An update adds the extension counts of newer listings and
subtracts the stored counts of the listings they supersede. Old lines are never reprocessed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.jobs.repo_index import RECENCY_COLUMNS, summarize_landed_files
from repocensus.operators.digests import digest
from repocensus.operators.indexers import MIN_FORMAT_COUNT, filter_by_min_count
from repocensus.operators.versions import get_listing_times, get_latest_records
from repocensus.scratch import checkpoint_eagerly
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.sinks.text import format_key_value_lines, write_file_list, write_text

_LISTINGS_SCHEMA = "repo_id string, source_path string, listed_at timestamp_ntz, landed boolean, commit_no int"
_EXTENSIONS_SCHEMA = (
    "repo_id string, commit_no int, extension string, file_count bigint"
)
_COUNTS_SCHEMA = "extension string, file_count bigint"


def update_counts_from_lines(
    lines: DataFrame, root: str, min_count: int = MIN_FORMAT_COUNT
) -> None:
    """Update the counts with listings that are already loaded as lines."""
    folder = CommitFolder(lines.sparkSession, root)
    with folder.commit() as commit:
        _update_counts(
            folder, commit, checkpoint_eagerly(digest(lines)), min_count, landed=False
        )


def update_counts_from_files(
    files: DataFrame, root: str, min_count: int = MIN_FORMAT_COUNT
) -> None:
    """Update the counts with landed listing files. The update is idempotent."""
    folder = CommitFolder(files.sparkSession, root)
    digest_scan = summarize_landed_files(files, by_extension=True)
    with folder.commit() as commit:
        write_file_list(digest_scan.unreadable, commit.path("unreadable"))
        _update_counts(folder, commit, digest_scan.rows, min_count, landed=True)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return the current ``extension, file_count``, including counts below the report threshold."""
    return CommitFolder(spark, root).read_latest("counts", _COUNTS_SCHEMA)


def compare_counts(
    before: DataFrame, after: DataFrame, min_count: int = MIN_FORMAT_COUNT
) -> DataFrame:
    """Return ``extension, count_before, count_after`` and whether it is now ``published``."""
    return (
        before.withColumnRenamed("file_count", "count_before")
        .join(after.withColumnRenamed("file_count", "count_after"), "extension", "full")
        .fillna(0)
        .withColumn("published", F.col("count_after") >= min_count)
    )


def _update_counts(
    folder: CommitFolder,
    commit: Commit,
    digests: DataFrame,
    min_count: int,
    *,
    landed: bool
) -> None:
    existing = folder.read_latest("listings", _LISTINGS_SCHEMA)
    incoming = get_listing_times(digests).withColumns(
        {"landed": F.lit(landed), "commit_no": F.lit(commit.number)}
    )
    listings = commit.write(
        "listings",
        get_latest_records(
            existing.unionByName(incoming), ["repo_id"], RECENCY_COLUMNS
        ),
    )
    upserted = listings.filter(F.col("commit_no") == commit.number)

    new_extension_counts = (
        digests.filter(F.col("extension").isNotNull())
        .join(upserted, ["repo_id", "source_path"])
        .select(
            "repo_id",
            "commit_no",
            "extension",
            F.col("entry_count").alias("file_count"),
        )
    )
    added = commit.write("extensions", new_extension_counts)
    superseded = existing.join(upserted, "repo_id", "semi")
    removed = folder.read_all("extensions", _EXTENSIONS_SCHEMA).join(
        superseded, ["repo_id", "commit_no"], "semi"
    )
    totals = (
        folder.read_latest("counts", _COUNTS_SCHEMA)
        .union(added.select("extension", "file_count"))
        .union(removed.select("extension", -F.col("file_count")))
        .groupBy("extension")
        .agg(F.sum("file_count").alias("file_count"))
    )
    counts = commit.write("counts", filter_by_min_count(totals, 1))
    write_text(
        format_key_value_lines(filter_by_min_count(counts, min_count)),
        commit.path("report"),
    )
