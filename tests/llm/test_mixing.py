from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repocensus.llm import flow, mixing, queries
from tests.llm.corpus import read_parquet_rows, table, with_conflicting_columns, words
from tests.support import assert_rows, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, tags array<string>, tokens bigint"
TAG_COMBINATIONS = [("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")]


def run_mix(spark, rows, weights, **kwargs) -> mixing.MixResult:
    documents = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    return mixing.mix_sources(
        documents, weights, sources=F.col("tags"), size=F.col("tokens"), **kwargs
    )


def test_redistributes_excess_from_capped_sources():
    weights = {"a": 5, "b": 2, None: 1, "off": 0}
    caps = {"a": 10, "b": 50, None: 900, "off": 9}
    assert flow.allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 50,
        None: 40,
        "off": 0,
    }
    assert flow.allocate_capped_shares(8, weights, caps) == {
        "a": 5,
        "b": 2,
        None: 1,
        "off": 0,
    }


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.sampled_from(TAG_COMBINATIONS), st.integers(0, 2), min_size=1, max_size=3
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 5))),
)
def test_route_tokens_finds_min_cost_max_flow(sizes, quotas):
    edges = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple[int, int] | None:
        supplied, received = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            supplied[pattern] += amount
            received[source] += amount
        if received - Counter(quotas) or any(
            supplied[key] > 2 * sizes[key] for key in sizes
        ):
            return None
        costs = [
            (token + 1) / sizes[key] for key in sizes for token in range(supplied[key])
        ]
        return sum(amounts), -sum(costs)

    routed = flow.route_tokens(sizes, quotas, max_epochs=2)
    best_score = max(
        filter(None, map(score_flow, product(range(5), repeat=len(edges))))
    )
    assert (
        score_flow([routed[pattern].get(source, 0) for pattern, source in edges])
        == best_score
    )


def test_assigns_shared_documents_to_source_without_exclusive_documents(spark):
    """Sampling shared documents for both sources would repeat them while web has unused ones."""
    rows = [(n, ["web"], 10) for n in range(100)] + [
        (n, ["web", "math"], 10) for n in range(100, 200)
    ]
    choices = run_mix(spark, rows, {"web": 1, "math": 1}).choices()
    expected = [(n, [("web" if n < 100 else "math", 1)]) for n in range(200)]
    assert_rows(choices.select("doc_id", "shares"), expected)


def test_overlapping_sources_meet_targets_and_upsample_evenly(spark):
    rows = [(n, ["a", "b", "c"], 1 + n % 9) for n in range(300)]
    choices = (
        run_mix(spark, rows, {"a": 1, "b": 4, "c": 2}, budget=3500).choices().collect()
    )
    sampled_tokens = Counter()
    for row in choices:
        sampled_tokens.update(
            {source: copies * row["size"] for source, copies in row.shares}
        )
    assert sampled_tokens == pytest.approx({"a": 500, "b": 2000, "c": 1000}, abs=9)
    assert {row.copies for row in choices} == {2, 3}


def test_reports_shortfall_and_respects_max_epochs(spark):
    result = run_mix(spark, [(1, ["a", "b"], 10)], {"a": 1, "b": 1}, budget=1000)
    assert result.sources.agg(F.sum("target"), F.sum("routed")).first() == (60, 30)
    assert_rows(result.documents().select("doc_id", "copies"), [(1, "my copies")] * 3)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = [(n, ["a"], 1 + n % 5) for n in range(200)]

    def sample_ids(rows, seed) -> set[int]:
        mixed = run_mix(spark, rows, {"a": 1}, budget=300, seed=seed).documents()
        return {row.doc_id for row in mixed.collect()}

    assert sample_ids(rows, 1) == sample_ids(rows[::-1], 1) != sample_ids(rows, 2)


def test_handles_nulls_duplicates_and_ineligible_rows(spark):
    eligible_rows = [(None, [None], 4), (1, [None, None], 4), *[(2, ["a"], 2)] * 2]
    ineligible_rows = [
        (3, ["a"], None),
        (4, ["a"], 0),
        (5, ["a"], -3),
        (6, None, 5),
        (7, [], 5),
        (8, ["x"], 5),
    ]
    mixed = run_mix(
        spark, eligible_rows + ineligible_rows, {None: 1, "a": 1}, budget=16
    ).documents()
    assert_rows(mixed.select("doc_id"), [(None,), (1,), *[(2,)] * 4])


def test_empty_input_returns_empty_mix(spark):
    result = run_mix(spark, [], {"a": 1})
    assert result.documents().count() == result.sources.count() == 0


def test_lower_sort_limit_refines_buckets_without_changing_selection(
    spark, monkeypatch
):
    rows = [(n, TAG_COMBINATIONS[n % 3], 1 + n % 17) for n in range(30_000)]
    weights = {"a": 7, "b": 3}
    expected = (
        run_mix(spark, rows, weights, budget=200_001)
        .choices()
        .select("doc_id", "copies")
    )
    original_search = mixing._lanes_of_positions
    bit_widths = []

    def search_spy(draws, searches, bits, finer_bits):
        bit_widths.append(finer_bits)
        return original_search(draws, searches, bits, finer_bits)

    monkeypatch.setattr(mixing, "SORTED_ROWS", 2)
    monkeypatch.setattr(mixing, "_lanes_of_positions", search_spy)
    actual = run_mix(spark, rows, weights, budget=200_001).choices()
    assert_rows(actual.select("doc_id", "copies"), expected)
    assert bit_widths == [52, 42, 0]


def test_rejects_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations of sources"):
        run_mix(spark, [(1, ["a"], 1), (2, ["b"], 1)], {})


def test_sample_source_totals_are_within_half_a_document_of_target(spark, corpus_dir):
    sizes = defaultdict(dict)
    for doc_id, text, _, source, _ in read_parquet_rows(corpus_dir, "documents"):
        sizes[source][doc_id] = len(words(text))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    for _ in weights:
        uncapped = weights.keys() - capped.keys()
        rate = (sum(totals.values()) - sum(capped.values())) / sum(
            weights[key] for key in uncapped
        )
        capped |= {
            key: 3 * totals[key]
            for key in uncapped
            if rate * weights[key] > 3 * totals[key]
        }
    targets = {key: rate * weight for key, weight in weights.items()} | capped

    result = queries.source_mix(spark, corpus_dir)
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    rows = result.collect()
    expected = [
        (*id_and_size, totals[key], float(targets[key]))
        for key in sizes
        for id_and_size in sizes[key].items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.taken <= 3 * row["size"] for row in rows)
    for source, doc_sizes in sizes.items():
        sampled_tokens = sum(row.taken for row in rows if row.source == source)
        assert abs(sampled_tokens - targets[source]) <= max(doc_sizes.values()) / 2 + 1
