"""Skew-aware joins for when the larger side may have hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
MAX_HOT_KEYS = 500
MAX_SALTS = 4096
MAX_BROADCAST_KEYS = 1_000_000
_SAMPLES_PER_TASK = 500


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting any hot keys.

    Supports inner, left, semi and anti joins.

    A sampling pass estimates key frequencies in ``rows``, which should therefore be a table or a
    checkpoint. Each hot key is salted across as many tasks as it needs, and its lookup rows are
    replicated for each salt. The estimate affects only partitioning, never the result.

    Any key outside the top ``MAX_HOT_KEYS`` is a small fraction of the data and is left to Spark's
    adaptive skew handling. Spark also decides whether to broadcast a small ``lookup``.
    """
    key_hash = F.xxhash64(*on)
    salt_counts = _estimate_salt_counts(
        rows.select(key_hash.alias("key")), rows_per_task
    )
    if not salt_counts:
        return rows.join(lookup, list(on), how)

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    # Salting by input partition id also spreads identical rows and is stable across task retries.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    # Align the join key types: equal values only hash the same if their types match.
    lookup = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
    )
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys_df`` has at most ``MAX_BROADCAST_KEYS`` rows.

    Expects a materialized table with a few numeric columns. Broadcasting avoids shuffling the wide
    rows on the other side of the join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def _estimate_salt_counts(keys_df: DataFrame, rows_per_task: int) -> dict[int, int]:
    samples_per_task = min(rows_per_task, _SAMPLES_PER_TASK)
    sample_counts = (
        keys_df.sample(samples_per_task / rows_per_task, seed=0).groupBy("key").count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") > samples_per_task)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key: min(math.ceil(count / samples_per_task), MAX_SALTS)
        for key, count in hot_keys
    }
