"""Partition weighted items into batches of roughly equal total weight."""

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.ranking import bisect, add_running_totals
from repocensus.scratch import checkpoint_eagerly

HEAVY_ITEMS_PER_BATCH = 16


def assign_balanced_batches(
    df: DataFrame, key_col: str, weight_col: str, num_batches: int
) -> DataFrame:
    """Add a 1-based ``batch_no`` that balances total weight across batches.

    ``key_col`` must be unique, and ``weight_col`` must hold non-negative integers.

    A fixed number of the heaviest items are assigned greedily, each to the least loaded batch.
    The rest are small relative to a batch. They are sorted by descending weight and fill the
    batches up to a common target load (water-filling). In both phases, a batch's load is at most
    the mean before it receives its last, and therefore lightest, item.
    """
    if num_batches < 1:
        raise ValueError("At least one batch is needed")
    df = checkpoint_eagerly(df)
    weight = F.col(weight_col)
    sorted_df = df.select(key_col, weight).orderBy(weight.desc(), key_col)
    if not (heaviest := sorted_df.take(HEAVY_ITEMS_PER_BATCH * num_batches)):
        return df.withColumn("batch_no", F.lit(1))
    load_heap = [(0, batch_no) for batch_no in range(1, num_batches + 1)]
    batch_by_key = {}
    for item_key, item_weight in heaviest:
        load, batch_by_key[item_key] = load_heap[0]
        heapq.heapreplace(load_heap, (load + item_weight, batch_by_key[item_key]))

    is_heavy = F.col(key_col).isin(list(batch_by_key))
    batch_map = F.create_map(
        *(F.lit(value) for pair in batch_by_key.items() for value in pair)
    )
    heavy_df = df.filter(is_heavy).withColumn(
        "batch_no", batch_map[F.col(key_col)].cast("int")
    )

    sort_key = F.format_string("%019d %s", F.lit(2**63 - 1) - weight, key_col)
    remaining_df = df.filter(~is_heavy).withColumns(
        {"_queue": F.lit(0), "_place": sort_key}
    )
    capacities = _compute_batch_capacities(
        [load for load, _ in load_heap], remaining_df.agg(F.sum(weight)).first()[0] or 0
    )
    batch_index = bisect(
        list(accumulate(capacities))[:-1], F.col("running_weight") - weight
    )
    batch_numbers = F.lit([batch_no for _, batch_no in sorted(load_heap, reverse=True)])
    light_df = add_running_totals(remaining_df, ["_queue"], "_place", weight)
    return heavy_df.union(
        light_df.select(*df.columns, F.get(batch_numbers, batch_index))
    )


def _compute_batch_capacities(loads: list[int], remaining_weight: int) -> list[float]:
    """Split ``remaining_weight`` to even out ``loads``; return the shares, heaviest batch first."""
    sorted_loads = sorted(loads)
    target_load = min(
        (remaining_weight + total) / count
        for count, total in enumerate(accumulate(sorted_loads), 1)
    )
    return [max(0.0, target_load - load) for load in reversed(sorted_loads)]
