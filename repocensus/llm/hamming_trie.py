"""Hamming-distance self-join of 64-bit values, using a dual traversal of a binary trie.

The traversal visits pairs of nodes at the same depth and prunes a pair once the Hamming distance
between their prefixes exceeds the budget. Spark expands the top of the trie and keeps splitting any
node pair that is too large for one task. Each task traverses its remaining subtrees locally.

The trie is dense near the root, so a large budget is most expensive there. Two values within the
budget differ either by at most half of it in their high 32 bits, or by less than half in their low
32 bits. The trie is therefore traversed twice, the second time with the halves swapped, and each
traversal applies the reduced budget to its upper 32 levels. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.llm.arrays import UnionFind
from repocensus.scratch import staged

VALUES_PER_TASK = 500_000

_BITS, _HALF = 64, 32
_LEVELS_PER_PASS = 4
_PAIRS_PER_BATCH = 1 << 16
_NODE_PAIR_COLUMNS = ["swapped", "upper_budget", "depth", "left", "right"]


def find_hamming_edges(
    values_df: DataFrame, max_distance: int, *, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` edges for a single-column DataFrame of distinct bigints.

    The edges have the same connected components as the graph of all pairs within ``max_distance``
    bits. Each task reduces its pairs to a spanning forest, so a dense cluster yields few edges.
    """
    if max_distance < 0:
        raise ValueError("The distance cannot be negative")
    members_df = _init_root_pairs(values_df, max_distance)
    ready_dfs = []
    for depth in range(_LEVELS_PER_PASS, _BITS + 1, _LEVELS_PER_PASS):
        members_df = _descend(members_df, depth, max_distance)
        sizes_df = members_df.groupBy(*_NODE_PAIR_COLUMNS).agg(
            F.count("*").alias("size"),
            F.min("own").alias("low"),
            F.max("own").alias("high"),
        )
        oversized_df = staged(sizes_df.filter(F.col("size") > max(values_per_task, 2)))
        if oversized_df.isEmpty():
            ready_dfs.append(members_df)
            break
        members_df = staged(members_df)
        ready_dfs.append(
            spread_join(members_df, oversized_df, _NODE_PAIR_COLUMNS, "anti")
        )
        both_exist = (F.col("low") == F.col("left")) & (F.col("high") == F.col("right"))
        members_df = spread_join(
            members_df, oversized_df.filter(both_exist), _NODE_PAIR_COLUMNS, "semi"
        )

    grouped = (
        reduce(DataFrame.unionByName, ready_dfs)
        .select(*_NODE_PAIR_COLUMNS, "value")
        .groupBy(*_NODE_PAIR_COLUMNS)
    )
    return grouped.applyInArrow(
        lambda table: _find_subtree_edges(table, max_distance), UnionFind.LINKS
    )


def _init_root_pairs(values_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per value and traversal. ``partner`` is the prefix of the paired node."""

    def init_traversal(value: Column, swapped: bool, upper_budget: int) -> DataFrame:
        return values_df.select(
            value.alias("value"),
            F.lit(swapped).alias("swapped"),
            F.lit(upper_budget).alias("upper_budget"),
            F.lit(0).cast("bigint").alias("partner"),
        )

    value = values_df[0]
    rotated = F.shiftleft(value, _HALF).bitwiseOR(F.shiftrightunsigned(value, _HALF))
    return init_traversal(value, False, max_distance // 2).union(
        init_traversal(rotated, True, (max_distance - 1) // 2)
    )


def _descend(members_df: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Pair each value's node at ``depth`` with its partner's descendants within the budget."""
    prefix, partner = F.col("own"), F.col("partner")
    budget = F.col("upper_budget") if depth <= _HALF else F.lit(max_distance)
    return (
        members_df.withColumn(
            "branch", F.explode(F.lit(list(range(1 << _LEVELS_PER_PASS))))
        )
        .withColumn(
            "partner", F.shiftleft(partner, _LEVELS_PER_PASS).bitwiseOR(F.col("branch"))
        )
        .withColumn("own", F.shiftrightunsigned("value", _BITS - depth))
        .filter(F.bit_count(prefix.bitwiseXOR(partner)) <= budget)
        .withColumns(
            {"left": F.least(prefix, partner), "right": F.greatest(prefix, partner)}
        )
        .withColumn("depth", F.lit(depth))
        .drop("branch")
    )


def _find_subtree_edges(members: pa.Table, max_distance: int) -> pa.Table:
    swapped, upper_budget, depth, _, _ = (
        members[name][0].as_py() for name in _NODE_PAIR_COLUMNS
    )
    values = np.sort(members["value"].to_numpy().view(np.uint64))
    union_find = UnionFind(len(values))
    for left, right in iter_close_pairs(values, depth, upper_budget, max_distance):
        union_find.link(left, right)
    if swapped:
        values = values << np.uint64(_HALF) | values >> np.uint64(_HALF)
    return union_find.links(values.view(np.int64))


def iter_close_pairs(
    values: np.ndarray, depth: int, upper_budget: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse from a node pair at ``depth`` and yield indices of values within ``max_distance``.

    ``values`` holds the sorted values of both nodes, or of one node paired with itself. A node is
    an index range in that array, and its children split where the next bit changes to 1.
    """
    prefixes = values >> np.uint64(_BITS - depth)
    split_index = int(np.searchsorted(prefixes, prefixes[0], "right"))
    distance = int(prefixes[0] ^ prefixes[-1]).bit_count()
    first_pair = [0, split_index, split_index if distance else 0, len(values), distance]
    stack = [(depth, np.array(first_pair)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # If both nodes hold a single value, compare them directly instead of descending.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        a = a_start[is_leaf_pair]
        b = b_start[is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_distance)
        yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            budget = upper_budget if depth < _HALF else max_distance
            children = _expand_child_pairs(
                values, pairs[:, ~is_leaf_pair], depth, budget
            )
            for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
                stack.append((depth + 1, children[:, start : start + _PAIRS_PER_BATCH]))


def _expand_child_pairs(
    values: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, distances = pairs
    shift = np.uint64(_BITS - 1 - depth)
    a_mid = np.searchsorted(values, (values[a_start] >> shift | np.uint64(1)) << shift)
    b_mid = np.searchsorted(values, (values[b_start] >> shift | np.uint64(1)) << shift)
    children = np.hstack(
        [
            [a_start, a_mid, b_start, b_mid, distances],
            [a_mid, a_end, b_mid, b_end, distances],
            [a_start, a_mid, b_mid, b_end, distances + 1],
            [a_mid, a_end, b_start, b_mid, distances + 1],
        ]
    )
    a_start, a_end, b_start, b_end, distances = children
    is_reversed = a_start > b_start
    return children[
        :, (a_start < a_end) & (b_start < b_end) & ~is_reversed & (distances <= budget)
    ]
