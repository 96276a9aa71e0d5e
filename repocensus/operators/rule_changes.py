"""Compare rule results between analyses and between loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.operators.rule_stats import aggregate_runs
from repocensus.operators.versions import unpivot_pairs, pair_consecutive_files
from repocensus.scratch import checkpoint_eagerly


def compare_analyses(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return per-rule totals for the old and new log of each pair, null for a side with no runs."""
    is_new = F.col("is_new")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    # Checkpoint eagerly, or Spark would skip count validation when there are no pairs.
    return (
        checkpoint_eagerly(aggregate_runs(runs, "source_path", "rule_id"))
        .join(unpivot_pairs(pairs), "source_path")
        .groupBy("project_name", "old_path", "new_path", "rule_id")
        .agg(
            sum_if(~is_new, "entry_point_count").alias("old_entry_points"),
            sum_if(~is_new, "issue_count").alias("old_issues"),
            sum_if(is_new, "entry_point_count").alias("new_entry_points"),
            sum_if(is_new, "issue_count").alias("new_issues"),
        )
    )


def find_result_changes(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the rules that ``appeared``, ``vanished`` or ``changed`` between consecutive logs."""
    comparison = compare_analyses(
        runs, pair_consecutive_files(logs, "project_name", "logged_at")
    )
    metric_columns = [
        "old_entry_points",
        "old_issues",
        "new_entry_points",
        "new_issues",
    ]
    old_entry_points, old_issues, new_entry_points, new_issues = map(
        F.col, metric_columns
    )
    change = (
        F.when(old_issues.isNull(), "appeared")
        .when(new_issues.isNull(), "vanished")
        .when(
            (old_entry_points != new_entry_points) | (old_issues != new_issues),
            "changed",
        )
    )
    return comparison.filter(change.isNotNull()).select(
        "project_name",
        "old_path",
        "new_path",
        "rule_id",
        change.alias("change"),
        *metric_columns
    )


def compare_with_history(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Count each rule's projects by how their maximum issue count compares with earlier loads."""
    group_keys = ["rule_id", "project_name"]
    combined_runs = runs.select(
        *group_keys, F.col("issue_count").alias("new")
    ).unionByName(
        history.select(*group_keys, F.col("issue_count").alias("old")),
        allowMissingColumns=True,
    )
    new_issues = F.col("new")
    old_issues = F.col("old")
    return (
        combined_runs.groupBy(*group_keys)
        .agg(F.max(new_issues).alias("new"), F.max(old_issues).alias("old"))
        .groupBy("rule_id")
        .agg(
            F.count_if(new_issues > old_issues).alias("more_issues"),
            F.count_if(new_issues < old_issues).alias("fewer_issues"),
            F.count_if(new_issues == old_issues).alias("same_issues"),
            F.count_if(old_issues.isNull()).alias("only_new"),
            F.count_if(new_issues.isNull()).alias("only_old"),
        )
    )


def detect_catalog_drift(
    runs: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Reconcile the catalog against the runs and return mismatched rules with their run counts.

    The ``status`` is ``unlisted`` for a rule that ran but is not in the catalog, ``stopped`` for a
    listed rule that ran only in earlier loads, and ``never_ran`` for a listed rule with no runs.
    """
    new_run_counts = runs.groupBy("rule_id").agg(F.count("*").alias("new_runs"))
    old_run_counts = history.groupBy("rule_id").agg(F.count("*").alias("old_runs"))
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("new_runs") & F.isnull("old_runs"), "never_ran")
        .when(F.isnull("new_runs"), "stopped")
    )
    return (
        catalog.select("rule_id", F.lit(True).alias("listed"))
        .join(new_run_counts, "rule_id", "full")
        .join(old_run_counts, "rule_id", "full")
        .select("rule_id", status.alias("status"), "new_runs", "old_runs")
        .dropna(subset="status")
        .fillna(0)
    )
