"""Near-duplicate detection by SimHash (Charikar, 2002).

Documents are linked if their 64-bit fingerprints are within a small Hamming distance, then grouped
into connected components. Fingerprints are deduplicated before the search, so exact duplicates do
not add to its cost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.llm.arrays import slice_by_size
from repocensus.llm.classes import (
    find_cluster_representatives,
    first_document_per_group,
    keep_representatives,
)
from repocensus.llm.columns import (
    ascii_lower,
    evaluate_once,
    document_key,
    ngram_hashes,
    words,
)
from repocensus.llm.hamming_trie import find_hamming_edges
from repocensus.scratch import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASHES_PER_BATCH = 1 << 18


def simhash_components(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row, based on its full ``text``.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text is a single shingle. The fingerprint is a bigint in which each bit is 1 if it is
    set in more than half of the shingles' XXH64 hashes, counting duplicates.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, where edges join
    fingerprints within Hamming distance ``max_distance``. The edge search is exact. Null texts and
    texts without words get fingerprint 0 and are clustered like any others. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Other columns
    are ignored.
    """
    fingerprints, representatives = _cluster_by_fingerprint(
        documents, shingle_words, max_distance
    )
    return spread_join(fingerprints, representatives, ["node"]).select(
        "document.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the :func:`simhash_components`.

    All columns are preserved, regardless of their names. Empty input produces empty output.
    """
    _, representatives = _cluster_by_fingerprint(documents, shingle_words, max_distance)
    return keep_representatives(documents, representatives)


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints (``node``) and each distinct one's representative (``leader``)."""
    hashes = _hash_shingles(F.col("text"), shingle_words)
    hashed = documents.select(document_key().alias("document"), hashes.alias("hashes"))
    schema = hashed.select("document").schema.add("node", "long")
    fingerprints = staged(hashed.mapInArrow(_fingerprint_batches, schema))
    nodes = staged(first_document_per_group(fingerprints, "node"))
    return fingerprints, find_cluster_representatives(
        nodes, staged(find_hamming_edges(nodes.select("node"), max_distance))
    )


def _hash_shingles(text: Column, shingle_words: int) -> Column:
    def compute_hashes(tokens: Column) -> Column:
        is_short = F.size(tokens).between(1, shingle_words - 1)
        single_shingle_hash = F.array(F.xxhash64(F.concat_ws(" ", tokens)))
        return F.when(is_short, single_shingle_hash).otherwise(
            ngram_hashes(tokens, shingle_words)
        )

    return evaluate_once(words(ascii_lower(text)), compute_hashes)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["document"]).append_column(
            "node", _majority_bits(batch["hashes"])
        )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each hash list, deriving bit counts from byte histograms."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    sizes = hash_lists.value_lengths().to_numpy()
    majority = np.zeros((len(sizes), 8, 8), dtype=bool)
    for row_slice in slice_by_size(sizes + 256, _HASHES_PER_BATCH):
        hash_bytes = (
            hash_lists[row_slice].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        num_texts = len(sizes[row_slice])
        histogram_offsets = np.repeat(np.arange(num_texts) * 256, sizes[row_slice])
        for byte_index in range(8):
            byte_counts = np.bincount(
                histogram_offsets + hash_bytes[:, byte_index], minlength=num_texts * 256
            )
            set_bit_counts = byte_counts.reshape(num_texts, 256) @ byte_to_bits
            majority[row_slice, byte_index] = (
                2 * set_bit_counts > sizes[row_slice, None]
            )
    return pa.array(np.packbits(majority.reshape(-1), bitorder="little").view(np.int64))
