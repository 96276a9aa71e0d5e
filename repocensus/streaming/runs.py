"""A run table updated incrementally from log lines that may arrive out of order or arbitrarily late.

A late line can change or invalidate runs that are already published, so a log's state must never be
expired by a watermark. The state is stored in files, not in executor memory. Each commit contains:

``lines``
    the batch's rule lines
``redo``
    the position to reprocess from, for each existing log that the batch affects
``pages``
    one row for each range of ``page_lines`` positions of a log that may have changed, with all
    runs that end there. It supersedes the previous rows for that page, even if it has no runs.

A line can only change runs that end at or after it, and a plain done line (one that is not also a
begin line) leaves no block open. So a log is reprocessed only from the last such line before the
first affected page, which avoids repeatedly reprocessing a growing log in full. Pages also record
which commits contain their lines, and only those commits are read.

Lines and pages are stored in :mod:`buckets <repocensus.streaming.buckets>`, and a batch reads only
the buckets of its own logs. Periodic compaction merges both from all previous commits, so that the
number of folders to scan stays bounded and older commits can expire.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repocensus.distributed.skew import spread_join
from repocensus.functions.log_patterns import has_rule_prefix
from repocensus.operators.blocks import track_blocks
from repocensus.operators.runs import (
    RUN_VALUE_COLUMNS,
    run_or_error_columns,
    is_run_or_error,
    require_valid_counts,
)
from repocensus.operators.versions import get_latest_records
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.streaming.buckets import (
    BUCKETS,
    list_bucket_folders,
    read_buckets,
    write_buckets,
)
from repocensus.streaming.publishing import COMPACT_EVERY, start_publishing

PAGE_LINES = 4096

_LINES_SCHEMA = "source_path string, project_name string, line_order bigint, line string, commit_no int"
_PAGES_SCHEMA = (
    "source_path string, page bigint, commit_no int, line_commits array<int>, idle_after bigint, "
    "findings array<struct<begin_line: bigint, project_name: string, rule_id: string, "
    "entry_point_count: bigint, issue_count: bigint, malformed_line: bigint>>"
)


def start_run_table(
    log_lines: DataFrame,
    output: str,
    *,
    interval: str | None = None,
    page_lines: int = PAGE_LINES,
    buckets: int = BUCKETS,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the run table under ``output``. ``page_lines`` and ``buckets`` cannot change on restart."""
    rule_lines = log_lines.filter(has_rule_prefix(F.col("line")))
    return start_publishing(
        rule_lines.select("source_path", "project_name", "line_order", "line"),
        output,
        partial(_publish_batch, page_lines=page_lines, buckets=buckets),
        interval=interval,
        compact_every=compact_every,
        fixed={"page_lines": page_lines, "buckets": buckets},
    )


def read_run_table(
    spark: SparkSession, output: str, *, strict: bool = True
) -> DataFrame:
    """Return the runs in all lines received so far, with their source log and first line.

    A malformed count never fails the stream, because a late line may place it outside any block.
    It does fail a ``strict`` read, as it does a batch load. Otherwise only the runs that would
    take a value from it are excluded.
    """
    pages = _get_latest_pages(
        read_buckets(
            spark, CommitFolder(spark, output).commits(), "pages", _PAGES_SCHEMA
        )
    )
    findings = pages.select("source_path", F.inline("findings"))
    if not strict:
        findings = findings.filter(F.col("malformed_line").isNull()).dropna(
            subset=RUN_VALUE_COLUMNS
        )
    return require_valid_counts(findings)


def _publish_batch(
    batch: DataFrame,
    commit: Commit,
    folder: CommitFolder,
    page_lines: int,
    buckets: int,
) -> None:
    spark = folder.spark
    previous_commits = folder.commits()
    page = F.floor(F.col("line_order") / page_lines)
    write_buckets(
        commit, "lines", batch.withColumn("commit_no", F.lit(commit.number)), buckets
    )
    lines = read_buckets(spark, [commit], "lines", _LINES_SCHEMA).withColumn(
        "first_page", page
    )
    if previous_commits:
        affected_buckets = list_bucket_folders(spark, commit, "lines")
        existing_pages = read_buckets(
            spark, previous_commits, "pages", _PAGES_SCHEMA, affected_buckets
        )
        plan = commit.write("redo", _plan_reprocessing(lines, existing_pages))
        lines = lines.union(
            _read_lines_to_reprocess(plan, previous_commits, affected_buckets).select(
                *lines.columns
            )
        ).persist()
    try:
        pages = _build_pages(lines, page, commit.number)
        if commit.is_compacted:
            pages = _get_latest_pages(
                read_buckets(spark, previous_commits, "pages", _PAGES_SCHEMA).union(
                    pages
                )
            )
            write_buckets(
                commit,
                "older_lines",
                _read_committed_lines(spark, previous_commits).distinct(),
                buckets,
            )
        write_buckets(commit, "pages", pages, buckets)
    finally:
        lines.unpersist()


def _plan_reprocessing(new_lines: DataFrame, existing_pages: DataFrame) -> DataFrame:
    """Return ``first_page``, ``restart`` and ``holders`` for each existing log with new lines.

    ``holders`` lists the commits that contain the lines after the ``restart`` position. If the page
    before ``first_page`` has no plain done line, the log is reprocessed from the beginning.
    """
    affected_logs = new_lines.groupBy("source_path").agg(
        F.min("first_page").alias("first_page")
    )
    page_offset = F.col("page") - F.col("first_page")
    source_commit = F.col("holder")
    restart_after = F.max(F.when(page_offset == -1, F.col("idle_after")))
    source_commits = F.when(
        restart_after.isNull(), F.collect_set(source_commit)
    ).otherwise(F.collect_set(F.when(page_offset >= -1, source_commit)))
    return (
        spread_join(existing_pages, affected_logs, ["source_path"])
        .withColumn("holder", F.explode("line_commits"))
        .groupBy("source_path", "first_page")
        .agg(restart_after.alias("restart"), source_commits.alias("holders"))
    )


def _read_committed_lines(
    spark: SparkSession, commits: list[Commit], buckets: Collection[int] | None = None
) -> DataFrame:
    """Read the lines that ``commits`` added, plus the older lines carried over by compaction."""
    compacted_commits = [commit for commit in commits if commit.is_compacted]
    added_lines = read_buckets(spark, commits, "lines", _LINES_SCHEMA, buckets)
    return added_lines.union(
        read_buckets(spark, compacted_commits, "older_lines", _LINES_SCHEMA, buckets)
    )


def _read_lines_to_reprocess(
    plan: DataFrame, previous_commits: list[Commit], affected_buckets: Collection[int]
) -> DataFrame:
    """Read the lines that ``plan`` needs. Compacted lines come from the first of ``previous_commits``."""
    source_commits = plan.select(F.explode("holders").alias("holder"))
    resolved_commits = source_commits.select(
        F.greatest("holder", F.lit(previous_commits[0].number))
    ).distinct()
    commit_numbers = {number for (number,) in resolved_commits.collect()}
    commits = [commit for commit in previous_commits if commit.number in commit_numbers]
    lines = spread_join(
        _read_committed_lines(plan.sparkSession, commits, affected_buckets),
        plan,
        ["source_path"],
    )
    return lines.filter(F.isnull("restart") | (F.col("line_order") > F.col("restart")))


def _build_pages(lines: DataFrame, page: Column, commit_no: int) -> DataFrame:
    """Build the pages from ``first_page`` onwards. Earlier lines only provide block context."""
    leaves_no_open_block = F.col("is_done") & F.isnull("begin")
    return (
        track_blocks(lines, from_opener=["project_name"])
        .filter(page >= F.col("first_page"))
        .groupBy("source_path", page.alias("page"))
        .agg(
            F.lit(commit_no).alias("commit_no"),
            F.collect_set("commit_no").alias("line_commits"),
            F.max(F.when(leaves_no_open_block, F.col("line_order"))).alias(
                "idle_after"
            ),
            F.collect_list(
                F.when(is_run_or_error(), F.struct(*run_or_error_columns()))
            ).alias("findings"),
        )
    )


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return get_latest_records(pages, ["source_path", "page"], ["commit_no"])
