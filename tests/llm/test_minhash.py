from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repocensus.llm import jaccard, queries
from repocensus.llm.minhash import compare_minhash, minhash, near_duplicate_classes
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, replace_words, generate_prose, table
from tests.support import assert_rows


def shingles(text: str | None) -> set[tuple]:
    tokens = corpus.words((text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def classes(rows) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    component_ids = corpus.brute_force_components(
        shingle_sets,
        lambda a, b: jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8,
    )
    return [(doc_id, component_ids[doc_id]) for doc_id, *_ in rows]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aAb \n", max_size=40), min_size=1, max_size=6))
def test_jaccard_matrix_returns_exact_similarities(texts):
    actual = jaccard.jaccard_matrix(
        pa.array(texts, pa.string()), np.arange(len(texts)), 5
    )
    assert actual.tolist() == [
        [jaccard_similarity(shingles(a), shingles(b)) for b in texts] for a in texts
    ]


def test_minhash_estimates_full_text_jaccard_similarity(spark):
    text = generate_prose(1, 50)
    long_text = generate_prose(2, 20_000)
    pairs = [
        (text, replace_words(text, n_changes, n_changes))
        for n_changes in range(0, 200, 5)
    ]
    pairs += [
        (long_text, long_text[: len(long_text) // 2] + generate_prose(3, 10_000)),
        (None, " "),
        ("a b", "A\nb"),
        ("a", ""),
    ]
    comparisons = table(spark, "left string, right string", pairs).select(
        compare_minhash(F.col("left"), F.col("right")), minhash(F.col("right"))
    )
    errors = []
    for (left, right), ((left_result, right_result), right_signature) in zip(
        pairs, comparisons.collect()
    ):
        assert left_result.likeness == 1 and right_result.signature == right_signature
        errors.append(
            right_result.likeness - jaccard_similarity(shingles(left), shingles(right))
        )
    assert np.abs(errors).max() < 0.13 and errors[-3:] == [0, 0, 0]
    assert np.mean(errors) == pytest.approx(0, abs=0.02)


def test_sample_matches_brute_force(spark, corpus_dir):
    expected = classes(corpus.read_parquet_rows(corpus_dir, "documents"))
    assert_rows(queries.minhash_classes(spark, corpus_dir), expected)


def test_finds_all_near_duplicates_in_large_bucket_of_mostly_dissimilar_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 50_000)
    variants = [replace_words(generate_prose(1, 20), 3, seed) for seed in range(60)]
    near_duplicates = [
        replace_words(text, 3, 100 + seed) for seed, text in enumerate(variants)
    ]
    rows = list(enumerate(variants + near_duplicates + [variants[7]] * 200))
    expected = classes(rows)
    assert 10 < len({component_id for _, component_id in expected}) <= 60
    assert_rows(near_duplicate_classes(table(spark, TEXT_SCHEMA, rows)), expected)


@pytest.fixture
def cousin_rows() -> list[tuple]:
    """Return synthetic near-duplicate pairs, all similar enough to share many LSH buckets."""
    variants = [replace_words(generate_prose(1, 20), 3, seed) for seed in range(15)]
    near_duplicates = [
        replace_words(text, 3, 100 + seed) for seed, text in enumerate(variants)
    ]
    return list(enumerate(variants + near_duplicates))


def test_verifies_candidate_groups_in_one_pass_when_they_fit_in_a_block(
    spark, monkeypatch, cousin_rows
):
    verified_links_spy = Mock(wraps=jaccard.verified_links)
    monkeypatch.setattr("repocensus.llm.minhash.verified_links", verified_links_spy)
    rows = [
        *cousin_rows,
        cousin_rows[3],
        (90, cousin_rows[4][1]),
        (91, None),
        (92, ""),
        (93, " "),
    ]
    assert_rows(near_duplicate_classes(table(spark, TEXT_SCHEMA, rows)), classes(rows))
    assert verified_links_spy.call_count == 1


def test_links_similar_group_members_only_if_they_share_a_bucket(spark):
    members = [(1, [10, 20]), (2, [10]), (3, [20]), (4, [20])]
    groups = spark.createDataFrame(
        [(1, node, True, buckets) for node, buckets in members],
        "group bigint, node bigint, is_probe boolean, buckets array<bigint>",
    )
    rows = [(1, None, None), (2, "a b", 3), (3, "A b", 3), (4, "a B", 3)]
    texts = table(spark, "node bigint, text string, bytes bigint", rows)
    assert_rows(jaccard.verified_links(groups, texts, 5, 0.8), [(4, 3)])


def test_handles_threshold_boundary_nulls_duplicates_and_conflicting_columns(
    spark, salted
):
    base_text = "a b c d e f g h i"
    rows = [
        (1, base_text),
        (2, base_text[:-2]),
        (3, f"x {base_text} y"),
        *[(4, None)] * 2,
        (5, " "),
        (None, base_text),
    ]
    documents = corpus.with_conflicting_columns(
        table(spark, TEXT_SCHEMA, [*rows, (None, "alone")])
    )
    expected = [(1, 1), (2, 1), (3, 3), (4, 4), (4, 4), (5, 4), (None, 1), (None, None)]
    assert_rows(near_duplicate_classes(documents), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(near_duplicate_classes(table(spark, TEXT_SCHEMA, [])), [])
