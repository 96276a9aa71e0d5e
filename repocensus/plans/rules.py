"""Queries about analyzer rules and their results."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.operators import rule_changes, rule_overlap, rule_stats
from repocensus.operators.runs import (
    extract_runs,
    extract_runs_with_location,
    extract_runs_with_history,
    timed_runs,
)
from repocensus.operators.versions import get_log_times
from repocensus.sources.tables import read_table, read_tables


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rule's project coverage, projects with issues and issue rate."""
    return rule_stats.summarize_rules(
        extract_runs(read_table(spark, data_dir, "log_lines"))
    )


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project, distinguishing clean projects from those with nothing to check."""
    log_lines = read_table(spark, data_dir, "log_lines")
    return rule_stats.summarize_projects(
        extract_runs(log_lines), get_log_times(log_lines)
    )


def top_projects_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 projects per rule by maximum issue count in a single run."""
    return rule_stats.find_top_projects_by_issues(
        extract_runs(read_table(spark, data_dir, "log_lines"))
    )


def issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up historical and new runs by language, category and severity, with subtotals."""
    runs = extract_runs_with_history(
        *read_tables(spark, data_dir, "log_lines", "rule_history")
    )
    return rule_stats.roll_up_issues(runs, read_table(spark, data_dir, "rule_catalog"))


def rule_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run durations for each rule."""
    return rule_stats.summarize_durations(
        timed_runs(read_table(spark, data_dir, "log_lines"))
    )


def issue_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag projects with unusually high issue counts for a rule, which suggest false positives."""
    return rule_stats.find_outliers(
        extract_runs(read_table(spark, data_dir, "log_lines"))
    )


def rule_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules whose results differ between consecutive analyses of a project."""
    log_lines = read_table(spark, data_dir, "log_lines")
    return rule_changes.find_result_changes(
        extract_runs_with_location(log_lines), get_log_times(log_lines)
    )


def rule_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's new runs with its historical baseline to detect analyzer regressions."""
    log_lines, history = read_tables(spark, data_dir, "log_lines", "rule_history")
    return rule_changes.compare_with_history(extract_runs(log_lines), history)


def rule_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that run but are missing from the catalog, and cataloged rules that do not run."""
    history, catalog = read_tables(spark, data_dir, "rule_history", "rule_catalog")
    runs = extract_runs(read_table(spark, data_dir, "log_lines"))
    return rule_changes.detect_catalog_drift(runs, history, catalog)


def regression_project_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of projects that triggers every rule that has ever raised an issue."""
    runs = extract_runs_with_history(
        *read_tables(spark, data_dir, "log_lines", "rule_history")
    )
    return rule_overlap.select_regression_suite(runs)


def rule_cofiring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rules that raise issues in the same projects to identify overlap."""
    return rule_overlap.group_cofiring_rules(
        extract_runs(read_table(spark, data_dir, "log_lines"))
    )
