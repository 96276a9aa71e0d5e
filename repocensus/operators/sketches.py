"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.functions.entries import entry, extension
from repocensus.operators.file_names import extract_file_names

# Distinct counts are exact up to 2 ** 14 values; above that, the standard error is 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Sketches are first merged in this many groups, so no task has to fetch one from every partition.
MERGE_GROUPS = 256


def extension_summaries(lines: DataFrame) -> DataFrame:
    """Return each extension's exact ``line_count`` and theta sketches of repositories and paths.

    A theta sketch keeps the smallest hashes, so it is unaffected by duplicates and row order.
    """
    line = F.col("line")
    hashed = lines.select(
        extension(line).alias("extension"),
        F.xxhash64("repo_id").alias("repo"),
        F.xxhash64(entry(line)).alias("path"),
        _merge_group(),
    )
    partial_summaries = hashed.groupBy("extension", "merge_group").agg(
        F.count("extension").alias("line_count"),
        F.theta_sketch_agg("repo", DISTINCT_SKETCH_BITS).alias("repos"),
        F.theta_sketch_agg("path", DISTINCT_SKETCH_BITS).alias("paths"),
    )
    return merge_extension_summaries(partial_summaries.filter(F.col("line_count") > 0))


def merge_extension_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the summaries of several crawls, as if their lines had been summarized together."""
    return (
        reduce(DataFrame.unionByName, summaries)
        .groupBy("extension")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.theta_union_agg("repos", DISTINCT_SKETCH_BITS).alias("repos"),
            F.theta_union_agg("paths", DISTINCT_SKETCH_BITS).alias("paths"),
        )
    )


def estimate_extension_counts(summaries: DataFrame) -> DataFrame:
    """Return ``extension, line_count, repo_estimate, path_estimate`` from the sketch summaries."""
    return summaries.select(
        "extension",
        "line_count",
        F.theta_sketch_estimate("repos").alias("repo_estimate"),
        F.theta_sketch_estimate("paths").alias("path_estimate"),
    )


def estimate_frequent_file_names(
    lines: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return ``file_name, line_estimate`` for names on at least ``1 / inverse_support`` of lines.

    Only fixed-size sketches are shuffled, never the raw names. They are sized so that counts are
    never underestimated, and are overestimated by less than half the threshold: no frequent name is
    missed, and none below half the threshold is returned.
    """
    max_items_tracked = F.lit(6 * inverse_support)
    partial_sketches = (
        extract_file_names(lines)
        .select("file_name", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("file_name"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(2 * inverse_support)
    )
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(top_items.alias("leaders"), F.sum("lines").alias("lines"))
        .select(F.inline("leaders").alias("file_name", "line_estimate"), "lines")
        .filter(F.col("line_estimate") * inverse_support >= F.col("lines"))
        .drop("lines")
    )


def estimate_count_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each rule's entry point and issue counts."""
    metrics = {"entry_points": "entry_point_count", "issues": "issue_count"}
    percentiles = [50, 90, 99]
    probabilities = [percentile / 100 for percentile in percentiles]
    rule_quantiles = runs.groupBy("rule_id").agg(
        F.count("*").alias("run_count"),
        *(
            F.percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(metric)
            for metric, column in metrics.items()
        ),
    )
    return rule_quantiles.unpivot(
        ["rule_id", "run_count"], list(metrics), "metric", "quantiles"
    ).select(
        "rule_id",
        "metric",
        "run_count",
        *(
            F.col("quantiles")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
