import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from repocensus.llm import queries
from repocensus.llm.hamming_trie import iter_close_pairs, find_hamming_edges
from repocensus.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm import corpus
from tests.llm.corpus import (
    TEXT_SCHEMA,
    replace_words,
    generate_prose,
    brute_force_components,
    table,
)
from tests.support import assert_rows


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(rows) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text, *_ in rows}
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, *_ in rows
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_matches_brute_force(spark, corpus_dir):
    components = expected_components(corpus.read_parquet_rows(corpus_dir, "documents"))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in components
    ]
    assert_rows(queries.simhash_groups(spark, corpus_dir), expected)


def test_handles_edge_case_and_near_duplicate_texts(spark, salted):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c",
        "a b c d",
        "É x y",
        "é x y",
        "z " * 9,
    ]
    texts += [
        generate_prose(1, 10_000),
        *(replace_words(generate_prose(2, 100), 1, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, "One")]
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in expected_components(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    assert_rows(simhash_components(table(spark, TEXT_SCHEMA, rows)), expected)


@settings(database=None, deadline=None)
@given(
    st.sets(st.frozensets(st.integers(0, 59), max_size=3), min_size=1),
    st.integers(0, 4),
)
def test_local_trie_traversal_yields_each_close_pair_once(bit_sets, distance):
    values = sorted(sum(1 << bit for bit in bits) for bits in bit_sets)
    pair_batches = iter_close_pairs(np.array(values, np.uint64), 4, distance, distance)
    actual = [
        (values[a], values[b])
        for left, right in pair_batches
        for a, b in zip(left, right)
    ]
    expected = [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= distance
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("distance", "per_task"), [(0, 9999), (1, 9999), (2, 250), (3, 9999)]
)
def test_finds_all_hamming_edges_regardless_of_bit_position_or_partitioning(
    spark, distance, per_task
):
    rng, values = random.Random(distance), set()
    for i in range(400):
        # Skew the data so that half of the values fall under one trie node at depth 8.
        base_value = rng.getrandbits(64 if i % 2 else 56)
        near_root_bits = [63, 62, 59, 55, 32, 31, 30, 27, 0]
        flipped_bits = rng.sample(
            rng.choice([range(64), near_root_bits]), rng.randint(1, 4)
        )
        values |= {base_value, base_value ^ sum(1 << bit for bit in flipped_bits)}
    values_df = table(
        spark, "value bigint", [(to_signed_int64(value),) for value in values]
    )
    edges = find_hamming_edges(values_df, distance, values_per_task=per_task).collect()
    expected = {
        frozenset({to_signed_int64(a), to_signed_int64(b)})
        for a in values
        for b in values
        if 0 < (a ^ b).bit_count() <= distance
    }
    assert set(map(frozenset, edges)) == expected


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(1)
    other_text = generate_prose(2)
    rows = [
        (None, text),
        (7, text.replace(" ", "\n")),
        *[(5, text)] * 300,
        (5, other_text),
    ]
    rows += [(9, None), (8, ""), (None, generate_prose(3)), (None, generate_prose(3))]
    documents = corpus.with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text), (5, other_text), (8, ""), (None, generate_prose(3))],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(simhash_components(table(spark, TEXT_SCHEMA, [])), [])
