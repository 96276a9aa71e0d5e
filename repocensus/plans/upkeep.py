"""Queries that maintain persistent tables through initial loads, upserts and compaction."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.jobs import format_counts, repo_index, rule_results
from repocensus.scratch import create_scratch_path
from repocensus.sources.tables import read_table


def repo_index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index each repository's latest loaded listing, then upsert listings from the landing zone."""
    output = output or create_scratch_path(spark)
    repo_index.merge_lines(read_table(spark, data_dir, "listing_lines"), output)
    repo_index.merge_files(read_table(spark, data_dir, "listing_files"), output)
    return repo_index.read_index(spark, output)


def file_format_counts_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare extension counts of the latest listings before and after merging new raw files."""
    output = output or create_scratch_path(spark)
    format_counts.update_counts_from_lines(
        read_table(spark, data_dir, "listing_lines"), output
    )
    previous_counts = format_counts.read_counts(spark, output)
    format_counts.update_counts_from_files(
        read_table(spark, data_dir, "listing_files"), output
    )
    return format_counts.compare_counts(
        previous_counts, format_counts.read_counts(spark, output)
    )


def rule_results_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current result per project and rule from historical runs, then from newer logs."""
    output = output or create_scratch_path(spark)
    rule_results.merge_history(read_table(spark, data_dir, "rule_history"), output)
    rule_results.merge_logs(read_table(spark, data_dir, "log_lines"), output)
    return rule_results.read_results(spark, output)


def rule_history_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the run table losslessly by aggregating identical rows."""
    history = read_table(spark, data_dir, "rule_history")
    return rule_results.compact_history(history, output or create_scratch_path(spark))
