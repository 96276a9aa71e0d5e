"""Queries based on approximate sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.models.build_tool import train_build_tool_model
from repocensus.models.issue_likelihood import train_issue_model
from repocensus.models.stacks import cluster_stacks
from repocensus.operators import sketches
from repocensus.operators.runs import extract_runs_with_history
from repocensus.scratch import create_scratch_path
from repocensus.sinks.tables import write_table
from repocensus.sources.tables import read_table, read_tables


def approx_repos_per_extension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches and estimate repository and path counts per extension."""
    extension_sketches = sketches.extension_summaries(
        read_table(spark, data_dir, "listing_lines")
    )
    return sketches.estimate_extension_counts(
        write_table(extension_sketches, output or create_scratch_path(spark))
    )


def approx_frequent_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which file names appear on at least 0.1% of lines without counting every name."""
    return sketches.estimate_frequent_file_names(
        read_table(spark, data_dir, "listing_lines")
    )


def approx_rule_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of entry point and issue counts per run for each rule."""
    runs = extract_runs_with_history(
        *read_tables(spark, data_dir, "log_lines", "rule_history")
    )
    return sketches.estimate_count_quantiles(runs)


def build_tool_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on extensions to predict the build tool where markers are missing or disagree."""
    lines = read_table(spark, data_dir, "listing_lines")
    return train_build_tool_model(lines, output or create_scratch_path(spark))


def issue_likelihood_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score repositories by the probability of finding issues, to prioritize the analysis queue."""
    lines, log_lines = read_tables(spark, data_dir, "listing_lines", "log_lines")
    return train_issue_model(lines, log_lines, output or create_scratch_path(spark))


def repo_language_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster repositories by language distribution to identify common stacks."""
    lines, suffixes = read_tables(spark, data_dir, "listing_lines", "language_suffixes")
    return cluster_stacks(lines, suffixes, output or create_scratch_path(spark))
