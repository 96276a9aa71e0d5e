"""Streaming queries over listings. None uses a watermark, because late listings must always count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repocensus.operators import indexers
from repocensus.operators.build_tools import find_root_build_files
from repocensus.operators.indexers import CSHARP_SUFFIX, MIN_FORMAT_COUNT
from repocensus.sinks import text
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.sources.landed import scan_landed
from repocensus.sources.scans import as_listing_lines, is_unreadable
from repocensus.streaming.publishing import start_publishing

_COUNTS_SCHEMA = "extension string, file_count bigint"


def start_format_counts(
    lines: DataFrame,
    output: str,
    *,
    min_count: int = MIN_FORMAT_COUNT,
    interval: str | None = None
) -> StreamingQuery:
    """Publish the ``counts`` and text ``report`` of the common extensions after each batch.

    The state is one counter per extension. A batch processes only the counters that it increments,
    writes them to ``changes``, and upserts them into the previous report. Counts never decrease, so
    rows never have to be deleted from the report.
    """

    def publish_batch(batch: DataFrame, commit: Commit, folder: CommitFolder) -> None:
        changes = commit.write("changes", batch)
        unchanged = folder.read_latest("counts", _COUNTS_SCHEMA).join(
            changes, "extension", "anti"
        )
        counts = commit.write("counts", unchanged.union(changes).hint("rebalance"))
        text.write_text(text.format_key_value_lines(counts), commit.path("report"))

    counts = indexers.find_common_formats(lines, min_count)
    fixed_settings = {"min_count": min_count}
    return start_publishing(
        counts,
        output,
        publish_batch,
        mode="update",
        interval=interval,
        fixed=fixed_settings,
    )


def read_format_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published ``extension, file_count`` rows."""
    return CommitFolder(spark, output).read_latest("counts", _COUNTS_SCHEMA)


def start_build_tool_queues(
    lines: DataFrame, markers: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Append each repository to ``queues/tag=<tag>`` in the batch that first detects that build tool.

    The state is one row per tag and repository. Deduplication uses an aggregation instead of
    ``dropDuplicates``, because partial aggregation combines duplicate lines before the shuffle.
    """

    def publish_batch(batch: DataFrame, commit: Commit, _: CommitFolder) -> None:
        is_new = F.col("first_batch") == F.col("last_batch")
        new_repos = batch.filter(is_new).select("tag", "repo_id")
        text.write_text_partitioned(
            commit.write("repos", new_repos), commit.path("queues")
        )

    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    tagged_repos = (
        find_root_build_files(lines, markers)
        .withColumn("batch", F.current_timestamp())
        .groupBy("tag", "repo_id")
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
    )
    return start_publishing(
        tagged_repos, output, publish_batch, mode="update", interval=interval
    )


def read_build_tool_queues(spark: SparkSession, output: str) -> DataFrame:
    """Return every ``tag, repo_id`` pair queued so far."""
    return CommitFolder(spark, output).read_all("repos", "tag string, repo_id string")


def start_language_counts(
    files: DataFrame,
    output: str,
    *,
    suffix: str = CSHARP_SUFFIX,
    interval: str | None = None
) -> StreamingQuery:
    """Append each landed listing's count to ``report``, and list unreadable files in ``quarantine``.

    Each file arrives complete in a single batch, so the query is stateless.
    """

    def publish_batch(batch: DataFrame, commit: Commit, _: CommitFolder) -> None:
        lines = as_listing_lines(scan_landed(batch))
        suffix_counts = indexers.count_files_with_suffix(
            lines, suffix, also_by=["status", "error"]
        )
        file_results = commit.write(
            "files", suffix_counts.filter((F.col("file_count") > 0) | is_unreadable())
        )
        counts = indexers.filter_by_min_count(file_results, 1).select(
            "repo_id", "file_count"
        )
        unreadable = file_results.filter(is_unreadable()).select(
            "source_path", "status", "error"
        )
        text.write_text(text.format_key_value_lines(counts), commit.path("report"))
        text.write_file_list(unreadable, commit.path("quarantine"))

    return start_publishing(
        files, output, publish_batch, interval=interval, fixed={"suffix": suffix}
    )


def read_language_counts(spark: SparkSession, output: str) -> DataFrame:
    """``source_path, repo_id, file_count`` of every file counted so far."""
    schema = "source_path string, repo_id string, file_count bigint"
    return indexers.filter_by_min_count(
        CommitFolder(spark, output).read_all("files", schema), 1
    )
