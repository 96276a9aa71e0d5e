"""MinHash signatures (Broder, 1997) and near-duplicate detection by locality-sensitive hashing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.components import find_connected_components
from repocensus.distributed.skew import broadcast_if_small, spread_join
from repocensus.llm.arrays import sizes_to_offsets, slice_texts_by_bytes
from repocensus.llm.classes import (
    find_cluster_representatives,
    first_document_per_group,
)
from repocensus.llm.columns import document_key
from repocensus.llm.jaccard import find_oversized_groups, verified_links
from repocensus.llm.shingles import splitmix64_finalize, hash_shingles
from repocensus.scratch import keeps_only_its_result, staged

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
PERMUTATIONS = 160
BAND_ROWS = 5

_MINHASH_DTYPE = np.dtype(">u4")
_BYTES_PER_BATCH = 1 << 18


def minhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's MinHash signature: 4 bytes for each of ``PERMUTATIONS`` permutations.

    Case and whitespace differences are ignored. A text shorter than a shingle counts as one shingle,
    so null, empty and blank texts all have the same signature, which is never null.
    """
    return F.arrow_udf(
        lambda texts: _serialize_signatures(_compute_signatures(texts, shingle_words)),
        "binary",
    )(text)


def compare_minhash(
    text: Column, *others: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return an array of ``signature, likeness`` structs for ``text``, then each of ``others``.

    ``likeness`` is the fraction of values in a :func:`minhash` signature that match the signature
    of ``text``. It estimates the Jaccard similarity of their shingle sets.
    """
    return_type = "array<struct<signature binary, likeness double>>"
    return F.arrow_udf(
        lambda *texts: _compare_signatures(texts, shingle_words), return_type
    )(text, *others)


@keeps_only_its_result
def near_duplicate_classes(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id`` for every row.

    Clusters are connected components of near-duplicate pairs, and ``class_id`` is the smallest id
    in the cluster. Texts are candidates if they match in an LSH band of ``band_rows`` MinHash
    values, and near duplicates if the exact Jaccard similarity of their shingle sets is at least
    ``min_similarity``. With the defaults, LSH misses three in a million pairs at the threshold.
    Later steps add no false negatives.

    Exact duplicates are collapsed first, using a 64-bit hash. Buckets with the same first (lowest
    hash) text form a candidate group. If a group fits into one block, a single task compares all
    its candidates. In an oversized group, each text is compared with the first, which resolves a
    group of near duplicates of any size in linear time. If one of its buckets still spans several
    clusters, the texts outside the largest cluster are compared with all others in that bucket.

    Null texts and texts without words form one cluster. Duplicate input rows are preserved.
    ``class_id`` is null only if the cluster has no non-null id. Other columns are ignored.
    """
    node = F.xxhash64("text").alias("node")
    keyed = documents.select(document_key().alias("document"), node, "text")
    with_signatures = keyed.withColumn(
        "signature", minhash(F.col("text"), shingle_words)
    )
    sketches = staged(
        with_signatures.select(
            "document", "node", _band_keys(band_rows).alias("buckets")
        )
    )
    members = _find_candidate_buckets(
        sketches.select("node", F.explode("buckets").alias("bucket"))
    )

    candidate_nodes = broadcast_if_small(staged(members.select("node").distinct()))
    texts = keyed.join(candidate_nodes, "node", "semi").select("node", "text")
    # Deduplicate after staging, so that it shares the shuffle needed for the join on node.
    texts = staged(texts.withColumn("bytes", F.octet_length("text"))).dropDuplicates(
        ["node"]
    )

    def verify_candidates(groups: DataFrame, texts: DataFrame) -> DataFrame:
        return staged(verified_links(groups, texts, shingle_words, min_similarity))

    candidate_groups = members.groupBy(F.col("first").alias("group"), "node")
    candidate_groups = staged(
        candidate_groups.agg(F.collect_list("bucket").alias("buckets"))
    )
    candidate_groups = spread_join(
        candidate_groups,
        staged(find_oversized_groups(candidate_groups, texts)),
        ["group"],
        "left",
    )
    is_first = F.col("node") == F.col("group")
    is_oversized = F.col("blocks").isNotNull()
    edges = find_connected_components(
        verify_candidates(
            candidate_groups.withColumn("is_probe", is_first | ~is_oversized), texts
        )
    )

    oversized_members = candidate_groups.filter(is_oversized & ~is_first).withColumn(
        "bucket", F.explode("buckets")
    )
    unresolved = staged(_find_unresolved_buckets(oversized_members, edges))
    if not unresolved.isEmpty():
        unresolved_nodes = broadcast_if_small(
            staged(unresolved.select("node").distinct())
        )
        edges = edges.union(
            verify_candidates(unresolved, texts.join(unresolved_nodes, "node", "semi"))
        )

    representatives = staged(
        find_cluster_representatives(first_document_per_group(sketches, "node"), edges)
    )
    clusters = spread_join(sketches, representatives, ["node"])
    return clusters.select("document.doc_id", F.col("leader.doc_id").alias("class_id"))


def _band_keys(band_rows: int) -> Column:
    band_bytes = band_rows * _MINHASH_DTYPE.itemsize
    starts = [1 + band * band_bytes for band in range(PERMUTATIONS // band_rows)]
    return F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
            for start in starts
        )
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket, node, first`` for buckets with more than one distinct text."""
    node_bounds = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    shared_buckets = staged(
        node_bounds.filter(F.col("first") != F.col("last")).drop("last")
    )
    return staged(
        spread_join(members, broadcast_if_small(shared_buckets), ["bucket"]).distinct()
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets that span several clusters. Buckets with identical members share a ``group``."""
    with_roots = members.join(components, "node", "left")
    with_roots = staged(
        with_roots.select("bucket", "node", F.coalesce("root", "node").alias("root"))
    )
    unresolved = (
        with_roots.groupBy("bucket", "root")
        .agg(F.count("*").alias("size"), F.bit_xor("node").alias("nodes"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("size", "root"))["root"].alias("largest"),
            F.bit_xor("nodes").alias("group"),
        )
        .filter(F.col("classes") > 1)
    )
    is_probe = (F.col("root") != F.col("largest")).alias("is_probe")
    groups = spread_join(with_roots, staged(unresolved), ["bucket"]).select(
        "group", "node", is_probe
    )
    return groups.distinct().withColumn("buckets", F.array("group"))


def _compute_signatures(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the MinHash signature of each text.

    For odd ``a``, ``a * x + b`` permutes 64-bit integers, and its upper 32 bits are a universal hash.
    """
    multipliers, addends = splitmix64_finalize(
        np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)
    ).reshape(2, -1)
    encoded = texts.dictionary_encode(null_encoding="encode")
    distinct_texts = encoded.dictionary
    min_hashes = np.empty((PERMUTATIONS, len(distinct_texts)), np.uint64)
    for batch in slice_texts_by_bytes(distinct_texts, _BYTES_PER_BATCH):
        hashes, shingle_counts = hash_shingles(distinct_texts[batch], shingle_words)
        offsets = sizes_to_offsets(shingle_counts)[:-1]
        permuted = np.empty_like(hashes)
        for row, multiplier, addend in zip(min_hashes, multipliers | 1, addends):
            np.add(np.multiply(hashes, multiplier, out=permuted), addend, out=permuted)
            row[batch] = np.minimum.reduceat(permuted, offsets)
    pa.default_memory_pool().release_unused()
    return (min_hashes.T >> 32).astype(_MINHASH_DTYPE)[encoded.indices.to_numpy()]


def _serialize_signatures(signatures: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in signatures], pa.binary())


def _compare_signatures(columns: Sequence[pa.Array], shingle_words: int) -> pa.Array:
    """Return each column's signature and its estimated similarity to the first column, per row.

    The columns are hashed together, so a text that appears in several is hashed only once.
    """
    signatures = np.empty((len(columns[0]), len(columns), PERMUTATIONS), _MINHASH_DTYPE)
    for batch in slice_texts_by_bytes(columns[0], 4 * _BYTES_PER_BATCH):
        batch_signatures = _compute_signatures(
            pa.concat_arrays([column[batch] for column in columns]), shingle_words
        )
        signatures[batch] = batch_signatures.reshape(
            len(columns), -1, PERMUTATIONS
        ).swapaxes(0, 1)
    fields = {
        "signature": _serialize_signatures(signatures.reshape(-1, PERMUTATIONS)),
        "likeness": pa.array((signatures == signatures[:, :1]).mean(axis=2).ravel()),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.arange(0, len(structs) + 1, len(columns)), structs
    )
