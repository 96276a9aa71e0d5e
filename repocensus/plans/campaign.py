"""Queries for planning and monitoring an analysis campaign by comparing listings with logs."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.operators import campaign
from repocensus.scratch import checkpoint_eagerly, create_scratch_path
from repocensus.sinks.text import write_text_partitioned
from repocensus.sources.tables import read_tables

_LINE_TABLES = ("listing_lines", "log_lines")


def analysis_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per build tool that were listed, analyzed, completed and had issues."""
    return campaign.compute_coverage_by_tool(
        *read_tables(spark, data_dir, *_LINE_TABLES, "build_markers")
    )


def analysis_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the repositories pending analysis, partitioned by reason."""
    backlog = checkpoint_eagerly(
        campaign.find_backlog(*read_tables(spark, data_dir, *_LINE_TABLES))
    )
    write_text_partitioned(
        backlog.select("reason", "repo_id"), output or create_scratch_path(spark)
    )
    return backlog


def analysis_batch_plan(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 16
) -> DataFrame:
    """Split the repositories pending analysis into equally sized batches, one per worker."""
    tables = read_tables(spark, data_dir, *_LINE_TABLES)
    plan = checkpoint_eagerly(campaign.assign_backlog_batches(*tables, batches))
    write_text_partitioned(
        plan.select("batch_no", "repo_id"), output or create_scratch_path(spark)
    )
    return plan


def issue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories within each primary language by latest issue count per source file."""
    tables = read_tables(spark, data_dir, *_LINE_TABLES, "language_suffixes")
    return campaign.rank_issue_density(*tables)


def rule_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find default rules that should have run on an analyzed repository but never completed."""
    tables = read_tables(
        spark, data_dir, *_LINE_TABLES, "language_suffixes", "rule_catalog"
    )
    return campaign.find_missed_rules(*tables)


def unfinished_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of unfinished analyses by repository size."""
    return campaign.compute_unfinished_rate_by_size(
        *read_tables(spark, data_dir, *_LINE_TABLES)
    )


def unstable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules whose issue counts differ between two analyses with the same file list."""
    return campaign.compute_rule_stability(*read_tables(spark, data_dir, *_LINE_TABLES))
