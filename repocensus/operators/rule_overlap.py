"""Rule coverage and co-occurrence across projects. A rule *fires* when a run raises an issue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.components import find_connected_components
from repocensus.distributed.cover import greedy_set_cover
from repocensus.distributed.pairs import count_shared_groups, filter_frequent_items
from repocensus.scratch import checkpoint_eagerly


def get_triggered_rules(runs: DataFrame) -> DataFrame:
    """Return the distinct ``project_name, rule_id`` pairs with at least one issue."""
    return (
        runs.filter(F.col("issue_count") > 0)
        .select("project_name", "rule_id")
        .distinct()
    )


def select_regression_suite(runs: DataFrame) -> DataFrame:
    """Select a small set of projects covering every triggered rule, in greedy set cover order."""
    selected_projects = greedy_set_cover(
        get_triggered_rules(runs), "project_name", "rule_id"
    )
    return selected_projects.withColumnsRenamed(
        {"gain": "new_rules", "covered": "covered_rules"}
    )


def group_cofiring_rules(
    runs: DataFrame, min_projects: int = 2, min_percent: int = 30
) -> DataFrame:
    """Group rules into connected components as ``rule_id, group_id, group_size, link_count``.

    Two rules share an edge if they fire together in at least ``min_projects`` projects and in at
    least ``min_percent`` percent of the projects where either fires (Jaccard similarity).
    """
    triggered_rules = checkpoint_eagerly(get_triggered_rules(runs))
    memberships, support_counts = filter_frequent_items(
        triggered_rules, "rule_id", min_projects
    )
    pairs = count_shared_groups(
        memberships, support_counts, "project_name", "rule_id", min_projects
    )
    union_size = F.col("support_a") + F.col("support_b") - F.col("shared")
    edges = checkpoint_eagerly(
        pairs.filter(F.col("shared") * 100 >= union_size * min_percent).select(
            "item_a", "item_b"
        )
    )

    endpoint_id = F.explode(F.array("item_a", "item_b")).alias("rule_id")
    endpoints = edges.select(endpoint_id, F.lit(True).alias("linked"))
    components = find_connected_components(edges).withColumnRenamed("node", "rule_id")
    rules = (
        triggered_rules.select("rule_id")
        .unionByName(endpoints, allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            F.coalesce(F.min("root"), "rule_id").alias("group_id"),
            F.count("linked").alias("link_count"),
        )
    )
    group_sizes = rules.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return rules.join(group_sizes, "group_id").select(
        "rule_id", "group_id", "group_size", "link_count"
    )
