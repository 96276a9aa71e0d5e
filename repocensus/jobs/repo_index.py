"""Maintain a table with one row per repository that summarizes its latest listing.

Listings are ranked by timestamp, then by path, with landed files beating loaded lines on a tie.
Merges always keep the highest-ranked row, so listings can be merged late, twice or in any order.

Each merge rewrites the whole index. A crawl touches a large share of the repositories anyway, and
the index is far smaller than the lines, which are never reprocessed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.functions.paths import strip_suffix
from repocensus.operators.digests import summarize_listings, digest
from repocensus.operators.versions import get_latest_records
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.sinks.text import write_file_list
from repocensus.sources.decoding import COMPRESSION_SUFFIXES
from repocensus.sources.landed import scan_landed
from repocensus.sources.scans import (
    MaterializedScan,
    as_listing_lines,
    materialize_scan,
)

RECENCY_COLUMNS = ["listed_at", "source_path", "landed"]
_SCHEMA = (
    "repo_id string, source_path string, listed_at timestamp_ntz, entry_count bigint, "
    "cs_count bigint, has_pom boolean, has_gradle boolean, has_composer boolean, landed boolean"
)


def summarize_landed_files(files: DataFrame, *, by_extension: bool) -> MaterializedScan:
    """Summarize landed listings, including empty ones. ``name.gz`` maps to repository ``name``."""
    repo_id = strip_suffix(F.col("repo_id"), *COMPRESSION_SUFFIXES)
    lines = as_listing_lines(scan_landed(files))
    digests = digest(lines, "status", "error", by_extension=by_extension)
    return materialize_scan(digests.withColumn("repo_id", repo_id))


def merge_lines(lines: DataFrame, root: str) -> None:
    """Merge listings that are already loaded as lines into the index, creating it if needed."""
    folder = CommitFolder(lines.sparkSession, root)
    with folder.commit() as commit:
        _upsert_listings(
            folder, commit, digest(lines, by_extension=False), landed=False
        )


def merge_files(files: DataFrame, root: str) -> None:
    """Merge landed listing files. The commit lists the ``unreadable`` ones, which are skipped."""
    folder = CommitFolder(files.sparkSession, root)
    digest_scan = summarize_landed_files(files, by_extension=False)
    with folder.commit() as commit:
        write_file_list(digest_scan.unreadable, commit.path("unreadable"))
        _upsert_listings(folder, commit, digest_scan.rows, landed=True)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Return the index as of the last committed merge."""
    return CommitFolder(spark, root).read_latest("index", _SCHEMA).drop("landed")


def _upsert_listings(
    folder: CommitFolder, commit: Commit, digests: DataFrame, *, landed: bool
) -> None:
    listings = summarize_listings(digests).withColumn("landed", F.lit(landed))
    existing = folder.read_latest("index", _SCHEMA)
    commit.write(
        "index",
        get_latest_records(
            existing.unionByName(listings), ["repo_id"], RECENCY_COLUMNS
        ),
    )
