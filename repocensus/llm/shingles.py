"""Vectorized hashing of word shingles over arrays of texts. Runs on the executors."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from repocensus.llm.arrays import positions_within_segments, sizes_to_offsets


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes, flattened in text order, and the shingle count per text.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces a single shingle, even if it is null or has no words.
    """
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    is_word = pc.not_equal(token_lists.flatten(), "")
    text_indices = token_lists.value_parent_indices().filter(is_word).to_numpy()
    encoded_words = token_lists.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded_words.indices.to_numpy()
    ]

    word_counts = np.bincount(text_indices, minlength=len(texts))
    offsets = sizes_to_offsets(np.maximum(word_counts, shingle_words))
    padded_hashes = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded_hashes[offsets[text_indices] + positions_within_segments(word_counts)] = (
        word_hashes
    )
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        window_hashes = splitmix64_finalize(
            window_hashes + padded_hashes[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.diff(offsets) - shingle_words + 1
    return (
        window_hashes[
            np.repeat(offsets[:-1], shingle_counts)
            + positions_within_segments(shingle_counts)
        ],
        shingle_counts,
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
