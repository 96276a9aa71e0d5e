"""Hierarchical best-fit bin packing of pieces into training sequences.

Pieces are hash-partitioned into groups, and each group is packed with best-fit decreasing. Nearly
full bins are final. Underfilled bins become the items of the next level, where bins from several
groups are combined and packed again. Packing uses only ids and lengths, and group size stays
bounded at every level.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.llm.columns import wrap_in_struct
from repocensus.scratch import staged

ITEMS_PER_GROUP = 10_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    nearly_full: float = 0.99,
    items_per_group: int = ITEMS_PER_GROUP,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    The pieces of a sequence are contiguous from offset 0, and their lengths sum to at most
    ``capacity``. Sequence ids are arbitrary numbers.

    Every row is placed exactly once, including duplicates, and ties are broken by storage order. A
    null length counts as 0; a length below 0 or above ``capacity`` raises an error. Input columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input
    produces empty output.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    length_error = F.raise_error(
        F.format_string(f"A length of %d does not fit into {capacity}", length)
    )
    size = F.when(length.between(0, capacity), length).otherwise(length_error)
    rows = wrap_in_struct(pieces, without=["sequence_id", "offset"], size=size)
    # Materialize the generated ids before use so that a task retry cannot change them.
    rows = staged(rows.withColumn("item", F.monotonically_increasing_id()), bulky=True)

    items = rows.select("item", "size")
    *lower_levels, placements = _pack_levels(
        items, capacity, capacity * nearly_full, items_per_group
    )
    for level in reversed(lower_levels):
        placements = _merge_level_placements(level, placements)
    packed_pieces = rows.join(placements.hint("shuffle_hash"), "item")
    return packed_pieces.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id, length, ids, doc_ids, offsets``.

    ``packed_pieces`` is the output of :func:`pack_pieces` for token pieces. The offsets mark where
    attention must be reset.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in input order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    free_capacities: list[int] = []
    bins_by_free_capacity = defaultdict(list)
    bins, offsets = [], []
    for item_index, size in enumerate(sizes):
        best_fit_index = bisect_left(free_capacities, size)
        if best_fit_index == len(free_capacities):
            bin_id, free_capacity = item_index, capacity
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        bins.append(bin_id)
        offsets.append(capacity - free_capacity)
        if not bins_by_free_capacity[free_capacity - size]:
            insort(free_capacities, free_capacity - size)
        bins_by_free_capacity[free_capacity - size].append(bin_id)
    return bins, offsets


def _pack_levels(
    items: DataFrame, capacity: int, fill_threshold: float, group_size: int
) -> list[DataFrame]:
    """Return one ``item, bin, offset, fill`` DataFrame per packing level, lowest level first."""
    levels = []
    num_items, num_groups = items.count(), math.inf
    while num_groups > (required_groups := max(1, math.ceil(num_items / group_size))):
        num_groups = required_groups
        # A bin reuses the id, and so the hash, of one of its items, so adjacent groups merge.
        item_hash = F.shiftrightunsigned(F.xxhash64("item"), 32)
        grouped = items.withColumn(
            "group", F.shiftright(item_hash * num_groups, 32)
        ).groupBy("group")
        schema = "item bigint, bin bigint, offset bigint, fill bigint"
        level = staged(
            grouped.applyInArrow(lambda table: _pack_group(table, capacity), schema)
        )
        levels.append(level)
        if num_groups > 1:
            underfilled_bins = level.filter(
                (F.col("item") == F.col("bin")) & (F.col("fill") < fill_threshold)
            )
            min_fill = underfilled_bins.agg(F.min("fill")).first()[0] or 0
            mergeable_bins = underfilled_bins.filter(
                F.col("fill") + min_fill <= capacity
            )
            items = mergeable_bins.select("item", F.col("fill").alias("size"))
            num_items = items.count()
    return levels


def _pack_group(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    item_ids = items["item"].to_numpy()
    sizes = items["size"].to_numpy()
    bins, offsets = pack_best_fit(sizes.tolist(), capacity)
    fills = np.bincount(bins, weights=sizes).astype(np.int64)
    return pa.table(
        {
            "item": item_ids,
            "bin": item_ids[bins],
            "offset": offsets,
            "fill": fills[bins],
        }
    )


def _merge_level_placements(level: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Remap the bin and offset of items in ``level`` whose bin was repacked in ``parent_level``."""
    bin_placements = parent_level.select("item", "bin", "offset").toDF(
        "bin", "outer_bin", "outer_offset"
    )
    return level.join(bin_placements, "bin", "left").select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
    )
