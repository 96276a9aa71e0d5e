"""Exact Jaccard similarity for candidate texts, without materialising a row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.llm.arrays import UnionFind
from repocensus.llm.shingles import hash_shingles
from repocensus.scratch import staged

BLOCK_BYTES = 2 << 20

# Shorter texts are weighted at this size, which limits a block to about a thousand texts.
_MIN_TEXT_WEIGHT_BYTES = 2 << 10
_SHINGLES_PER_BATCH = 4096


def verified_links(
    groups: DataFrame, texts: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return edges connecting each probe to the members of its group that meet ``min_similarity``.

    ``groups`` has columns ``group, node, is_probe, buckets``, and ``texts`` has
    ``node, text, bytes``. Two members are linked only if their ``buckets`` overlap.

    A group's probes and members are each partitioned into blocks of bounded size. A task compares
    one probe block with one member block (a tile) by matrix multiplication, and returns only a
    spanning forest of the similar pairs.
    """
    weighted = staged(_with_weight(groups, texts))
    weight = F.col("weight")
    block_counts = weighted.groupBy("group").agg(
        _count_blocks(F.when(F.col("is_probe"), weight)).alias("rows"),
        _count_blocks(weight).alias("columns"),
    )
    with_block_counts = spread_join(weighted, staged(block_counts), ["group"])

    def assign_block(count_col: str) -> Column:
        return F.pmod("node", count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    tile_cols = ["group", "row", "column"]
    member_cols = ["node", "buckets"]
    probes = with_block_counts.filter("is_probe").select(
        "group", assign_block("rows"), explode_blocks("columns"), *member_cols
    )
    members = with_block_counts.select(
        "group", explode_blocks("rows"), assign_block("columns"), *member_cols
    )
    return (
        probes.withColumn("is_probe", F.lit(True))
        .union(members.withColumn("is_probe", F.lit(False)))
        .toDF(*tile_cols, *member_cols, "is_probe")
        .groupBy(*tile_cols, *member_cols)
        .agg(F.max("is_probe").alias("is_probe"))
        .join(texts.select("node", "text"), "node")
        .groupBy(*tile_cols)
        .applyInArrow(
            lambda table: _find_tile_edges(table, shingle_words, min_similarity),
            UnionFind.LINKS,
        )
    )


def find_oversized_groups(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``group, blocks`` for the ``groups`` whose ``texts`` do not fit into one block."""
    grouped = _with_weight(groups, texts).groupBy("group")
    return grouped.agg(_count_blocks(F.col("weight")).alias("blocks")).filter(
        F.col("blocks") > 1
    )


def _with_weight(groups: DataFrame, texts: DataFrame) -> DataFrame:
    weight = F.greatest("bytes", F.lit(_MIN_TEXT_WEIGHT_BYTES))
    return groups.join(texts.select("node", weight.alias("weight")), "node")


def _count_blocks(weights: Column) -> Column:
    return F.least(F.ceil(F.sum(weights) / BLOCK_BYTES), F.count(weights))


def _find_tile_edges(
    tile: pa.Table, shingle_words: int, min_similarity: float
) -> pa.Table:
    probe_indices = np.flatnonzero(tile["is_probe"].to_numpy())
    similarity = jaccard_matrix(
        tile["text"].combine_chunks(), probe_indices, shingle_words
    )
    is_candidate = _shared_bucket_mask(tile["buckets"].combine_chunks(), probe_indices)
    matched_probes, matched_members = np.nonzero(
        is_candidate & (similarity >= min_similarity)
    )
    union_find = UnionFind(len(tile))
    union_find.link(probe_indices[matched_probes], matched_members)
    return union_find.links(tile["node"].to_numpy())


def _shared_bucket_mask(buckets: pa.ListArray, probe_indices: np.ndarray) -> np.ndarray:
    """Return a probe-by-member mask that is true where the two share at least one bucket."""
    encoded = buckets.flatten().dictionary_encode()
    incidence = np.zeros((len(buckets), len(encoded.dictionary)), np.float32)
    incidence[buckets.value_parent_indices().to_numpy(), encoded.indices.to_numpy()] = 1
    return incidence[probe_indices] @ incidence.T > 0


def jaccard_matrix(
    texts: pa.Array, probe_indices: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the Jaccard similarities between the texts at ``probe_indices`` and all ``texts``."""
    num_texts = len(texts)
    hashes, shingle_counts = hash_shingles(texts, shingle_words)
    encoded_hashes = np.unique(hashes, return_inverse=True)[1]
    flat_indices = np.sort(
        encoded_hashes * num_texts + np.repeat(np.arange(num_texts), shingle_counts)
    )
    shingle_ids, text_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], num_texts
    )
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = np.bincount(shingle_ids) > 1
    column_indices = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]
    num_shared = int(is_shared.sum())
    intersections = np.zeros((len(probe_indices), num_texts))
    for start in range(0, num_shared, _SHINGLES_PER_BATCH):
        batch = slice(
            *np.searchsorted(column_indices, [start, start + _SHINGLES_PER_BATCH])
        )
        incidence = np.zeros(
            (num_texts, min(_SHINGLES_PER_BATCH, num_shared - start)), np.float32
        )
        incidence[text_ids[batch], column_indices[batch] - start] = 1
        intersections += incidence[probe_indices] @ incidence.T
    intersections[np.arange(len(probe_indices)), probe_indices] = set_sizes[
        probe_indices
    ]
    return intersections / (set_sizes[probe_indices, None] + set_sizes - intersections)
