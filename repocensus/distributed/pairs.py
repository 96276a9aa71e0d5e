"""Co-occurrence counts for pairs of items within groups."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.scratch import staged

# Items per side of each matrix product. Bounds task memory regardless of the total item count.
TILE_ITEMS = 512


def filter_frequent_items(
    members: DataFrame, item: str, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Filter distinct (group, ``item``) rows to items found in at least ``min_support`` groups.

    Returns the filtered rows and each frequent item with its ``support`` (group count). An itemset
    is never more frequent than its members, so infrequent items can be pruned up front.
    ``members`` is scanned several times and should be a table or a checkpoint.
    """
    support_df = members.groupBy(item).agg(F.count(item).alias("support"))
    support_df = staged(support_df.filter(F.col("support") >= max(min_support, 1)))
    return spread_join(members, support_df, [item], "semi"), support_df


def count_shared_groups(
    members: DataFrame,
    support_df: DataFrame,
    group_col: str,
    item: str,
    min_support: int,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that co-occur in at least ``min_support`` groups.

    Each row holds the co-occurrence count ``shared`` and the support of both items.

    Pairs are never enumerated per group. Each task encodes thousands of groups at a time as a
    binary incidence matrix and computes ``X.T @ X``, giving one partial count per pair per batch.
    A group is one matrix row, no longer than the item list from :func:`filter_frequent_items`.
    """
    baskets = members.groupBy(group_col).agg(F.collect_set(item).alias("items"))
    return (
        baskets.filter(F.size("items") > 1)
        .select("items")
        .mapInArrow(
            _count_partial_cooccurrences, "item_a string, item_b string, shared bigint"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_support)
        .join(support_df.toDF("item_a", "support_a"), "item_a")
        .join(support_df.toDF("item_b", "support_b"), "item_b")
    )


def _count_partial_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = pc.list_flatten(batch["items"])
        vocabulary = pc.unique(items).sort()
        row_idx = pc.list_parent_indices(batch["items"]).to_numpy()
        col_idx = pc.index_in(items, vocabulary).to_numpy()
        tiles = [
            range(start, min(start + TILE_ITEMS, len(vocabulary)))
            for start in range(0, len(vocabulary), TILE_ITEMS)
        ]
        for left, right in combinations_with_replacement(tiles, 2):
            counts = _build_incidence_matrix(
                row_idx, col_idx, left
            ).T @ _build_incidence_matrix(row_idx, col_idx, right)
            a_idx, b_idx = np.nonzero(np.triu(counts, 1) if left == right else counts)
            yield pa.record_batch(
                {
                    "item_a": vocabulary.take(a_idx + left.start),
                    "item_b": vocabulary.take(b_idx + right.start),
                    "shared": counts[a_idx, b_idx].astype(np.int64),
                }
            )


def _build_incidence_matrix(
    row_idx: np.ndarray, col_idx: np.ndarray, tile: range
) -> np.ndarray:
    matrix = np.zeros((row_idx[-1] + 1, len(tile)))
    in_tile = (col_idx >= tile.start) & (col_idx < tile.stop)
    matrix[row_idx[in_tile], col_idx[in_tile] - tile.start] = 1
    return matrix
