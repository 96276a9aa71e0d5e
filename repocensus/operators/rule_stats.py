"""Aggregate run statistics by rule and project.

Most functions first aggregate runs by project and rule, which benefits from Spark's map-side
aggregation. This reduces even the largest project to one row per rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.ranking import (
    weighted_quantile,
    add_running_totals,
    top_n_per_group,
)
from repocensus.distributed.skew import spread_join
from repocensus.scratch import checkpoint_eagerly

TOTAL_COLUMNS = ["run_count", "entry_point_count", "issue_count"]
UNKNOWN = "unknown"


def aggregate_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Group runs by ``keys`` and compute the ``TOTAL_COLUMNS``."""
    return runs.groupBy(*keys).agg(
        F.count("*").alias("run_count"),
        F.sum("entry_point_count").alias("entry_point_count"),
        F.sum("issue_count").alias("issue_count"),
    )


def summarize_rules(runs: DataFrame) -> DataFrame:
    """Return each rule's totals, project counts and issues per entry point."""
    return (
        aggregate_runs(runs, "rule_id", "project_name")
        .groupBy("rule_id")
        .agg(
            F.sum("run_count").alias("run_count"),
            F.count("*").alias("project_count"),
            F.count_if(F.col("issue_count") > 0).alias("projects_with_issues"),
            F.sum("entry_point_count").alias("entry_point_count"),
            F.sum("issue_count").alias("issue_count"),
        )
        .withColumn(
            "issues_per_entry_point", F.try_divide("issue_count", "entry_point_count")
        )
    )


def summarize_projects(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the totals, ``outcome`` and rule with the most issues for each project in ``logs``.

    ``logs`` must have one row per log.
    """
    issues = F.col("issue_count")
    top_rule = F.min(F.when(issues > 0, F.struct((-issues).alias("fewest"), "rule_id")))
    project_totals = (
        aggregate_runs(runs, "project_name", "rule_id")
        .groupBy("project_name")
        .agg(
            F.sum("run_count").alias("run_count"),
            F.count("*").alias("rule_count"),
            F.sum("entry_point_count").alias("entry_point_count"),
            F.sum(issues).alias("issue_count"),
            top_rule.alias("noisiest"),
        )
    )
    outcome = (
        F.when(F.col("run_count") == 0, "no_runs")
        .when(issues > 0, "issues")
        .when(F.col("entry_point_count") == 0, "no_entry_points")
        .otherwise("clean")
    )
    return (
        logs.groupBy("project_name")
        .agg(F.count("*").alias("log_count"))
        .join(project_totals, "project_name", "left")
        .fillna(0)
        .withColumns({"outcome": outcome, "top_rule_id": F.col("noisiest.rule_id")})
        .drop("noisiest")
    )


def find_top_projects_by_issues(runs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` projects per rule, ranked by the maximum issue count of a single run."""
    max_issues = (
        runs.filter(F.col("issue_count") > 0)
        .groupBy("rule_id", "project_name")
        .agg(F.max("issue_count").alias("issue_count"))
    )
    top_projects = top_n_per_group(
        max_issues, "rule_id", [F.desc("issue_count"), F.asc("project_name")], top_n
    )
    return top_projects.select("rule_id", "place", "project_name", "issue_count")


def roll_up_issues(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up totals by language, category and severity, with the grand total at ``depth`` 0."""
    dimensions = ["language_name", "category", "severity"]
    depth = sum(1 - F.grouping(dimension) for dimension in dimensions).cast("bigint")
    return (
        aggregate_runs(runs, "rule_id", "project_name")
        .join(catalog.select("rule_id", *dimensions), "rule_id", "left")
        .fillna(UNKNOWN, dimensions)
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"),
            F.count_distinct("project_name").alias("project_count"),
            *(F.sum(column).alias(column) for column in TOTAL_COLUMNS),
        )
        .select(
            "depth",
            *dimensions,
            "run_count",
            "project_count",
            "entry_point_count",
            "issue_count",
        )
    )


def summarize_durations(timed_runs: DataFrame) -> DataFrame:
    """Return the total, exact median, exact 95th percentile and maximum run duration per rule."""
    histogram = timed_runs.groupBy("rule_id", "duration_ms").agg(
        F.count("*").alias("runs"), F.count("duration_ms").alias("timed")
    )
    return (
        add_running_totals(
            checkpoint_eagerly(histogram), ["rule_id"], "duration_ms", F.col("timed")
        )
        .groupBy("rule_id")
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum("timed").alias("timed_count"),
            F.sum(F.col("duration_ms") * F.col("timed")).alias("total_ms"),
            weighted_quantile("duration_ms", 50).alias("p50_ms"),
            weighted_quantile("duration_ms", 95).alias("p95_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def find_outliers(runs: DataFrame, min_issues: int = 10, factor: int = 3) -> DataFrame:
    """Return rule and project pairs with more than ``factor`` times the expected issue count.

    The expected count is based on the rule's issues per entry point in all other projects.
    """
    pair_totals = checkpoint_eagerly(
        aggregate_runs(runs, "rule_id", "project_name").drop("run_count")
    )
    rule_totals = pair_totals.groupBy("rule_id").agg(
        F.sum("entry_point_count").alias("all_entry_points"),
        F.sum("issue_count").alias("all_issues"),
    )
    entry_points = F.col("entry_point_count")
    issues = F.col("issue_count")
    other_entry_points = F.col("all_entry_points") - entry_points
    other_issues = F.col("all_issues") - issues
    # The rates are compared by cross-multiplying decimals, which is exact and fits in 38 digits.
    observed = issues.cast("decimal(19)") * other_entry_points
    expected = entry_points.cast("decimal(19)") * other_issues
    return (
        spread_join(pair_totals.filter(issues >= min_issues), rule_totals, ["rule_id"])
        .filter((other_entry_points > 0) & (observed > expected * factor))
        .select(
            *pair_totals.columns,
            (expected.cast("double") / other_entry_points).alias("expected_issues"),
        )
    )
