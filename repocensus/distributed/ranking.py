"""Ranks, running totals and exact quantiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repocensus.distributed.skew import ROWS_PER_TASK

MAX_RANGE_BOUNDARIES = 4096


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the window group limit in each task before the shuffle, so skewed groups are safe.
    """
    window = Window.partitionBy(group_col).orderBy(*order_by)
    ranked_df = df.withColumn("place", F.row_number().over(window))
    return ranked_df.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("bigint")
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight: Column,
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the per-group cumulative sum ``running_weight`` and the group total ``group_weight``.

    ``order_col`` must be unique within a group, and ``df`` should be a table or a checkpoint.

    A plain window would sort a whole group in one task. Instead, about one row in ``rows_per_task``
    is sampled as a range boundary. Sampled groups, which include all large ones, are range
    partitioned on those boundaries, and each range is offset by the weight of the preceding ones.
    The boundaries affect only partitioning, never the result.
    """
    num_samples = min(df.count() // rows_per_task, MAX_RANGE_BOUNDARIES)
    if num_samples == 0:
        return _add_window_sums(df, group_cols, order_col, weight)

    group_hash = F.xxhash64(*group_cols)
    samples = (
        df.orderBy(F.xxhash64(*group_cols, order_col))
        .select(group_hash, order_col)
        .take(num_samples)
    )
    bounds = sorted({value for _, value in samples if value is not None})
    is_split = group_hash.isin(list({key for key, _ in samples}))
    bucketed_df = df.withColumn(
        "_range", F.when(is_split, bisect(bounds, F.col(order_col))).otherwise(0)
    )

    range_totals = (
        bucketed_df.filter(is_split)
        .groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_weight"))
    )
    offsets = _add_window_sums(
        range_totals, group_cols, "_range", F.col("_weight")
    ).select(
        *group_cols,
        "_range",
        (F.col("running_weight") - F.col("_weight")).alias("_before"),
        F.col("group_weight").alias("_total"),
    )
    partition_cols = [*group_cols, "_range"]
    return (
        _add_window_sums(bucketed_df, partition_cols, order_col, weight)
        .join(offsets.hint("shuffle_hash"), partition_cols, "left")
        .withColumn(
            "running_weight", F.col("running_weight") + F.coalesce("_before", F.lit(0))
        )
        .withColumn("group_weight", F.coalesce("_total", "group_weight"))
        .drop("_range", "_before", "_total")
    )


def weighted_quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose running weight reaches ``percent`` of the total."""
    meets_threshold = F.col("running_weight") * 100 >= F.col("group_weight") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))


def _add_window_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running_weight": F.sum(weight).over(running_window),
            "group_weight": F.sum(weight).over(full_window),
        }
    )


def bisect(bounds: list, value: Column) -> Column:
    """Count the sorted ``bounds`` that are at most ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        bound = F.get(F.lit(bounds), index + step - 1)
        return F.when(bound <= value, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
