"""Queries that replay a stored table through a streaming job and return its final output."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repocensus.scratch import create_scratch_path
from repocensus.sources.tables import read_table
from repocensus.streaming import levels, listings, runs, stalls
from repocensus.streaming.replay import replay_table


def stream_file_format_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the format report incrementally as listing lines arrive."""
    output = output or create_scratch_path(spark)
    replay_table(spark, data_dir, "listing_lines", listings.start_format_counts, output)
    return listings.read_format_counts(spark, output)


def stream_repos_by_build_tool(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue each repository once per build tool as soon as a matching marker arrives."""
    output = output or create_scratch_path(spark)
    markers = read_table(spark, data_dir, "build_markers")
    start_query = partial(listings.start_build_tool_queues, markers=markers)
    replay_table(spark, data_dir, "listing_lines", start_query, output)
    return listings.read_build_tool_queues(spark, output)


def stream_language_file_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the C# files in each listing file as it arrives."""
    output = output or create_scratch_path(spark)
    replay_table(
        spark, data_dir, "listing_files", listings.start_language_counts, output
    )
    return listings.read_language_counts(spark, output)


def stream_rule_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the run table incrementally from the log lines of running analyses."""
    output = output or create_scratch_path(spark)
    replay_table(spark, data_dir, "log_lines", runs.start_run_table, output)
    return runs.read_run_table(spark, output)


def stream_log_levels_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count log lines and active logs per hour and log level to monitor a campaign."""
    output = output or create_scratch_path(spark)
    replay_table(spark, data_dir, "log_lines", levels.start_hourly_levels, output)
    return levels.read_hourly_levels(spark, output)


def stream_analysis_stalls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: timedelta = stalls.STALL_THRESHOLD,
) -> DataFrame:
    """Detect analyses that stop logging, distinguishing those that resume from those that hang."""
    output = output or create_scratch_path(spark)
    start_query = partial(stalls.start_stall_watch, limit=limit)
    replay_table(spark, data_dir, "log_lines", start_query, output)
    return stalls.read_stalls(spark, output)
