"""Tests for quality filtering. The low-quality texts are synthetic, built to trigger the rules."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repocensus.llm import queries
from repocensus.llm.label_model import fit_label_model
from repocensus.llm.quality import assess_quality
from repocensus.llm.quality_signals import text_signals
from tests.llm.corpus import (
    TEXT_SCHEMA,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, get_physical_plan

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(text: str | None) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        len("".join(tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 5 * len(repeated_positions) > len(tokens),
    )


@pytest.fixture(scope="module")
def sample_scores(spark, corpus_dir):
    return {
        row.doc_id: row for row in queries.document_quality(spark, corpus_dir).collect()
    }


def test_sample_counts_match_python_reference(sample_scores, corpus_dir):
    expected = [
        (doc_id, *expected_base_counts(text))
        for doc_id, text, *_ in read_parquet_rows(corpus_dir, "documents")
    ]
    assert_rows([row[:7] for row in sample_scores.values()], expected)
    assert not any(row.kept and row.base_failed for row in sample_scores.values())


def test_predictions_match_held_out_labels(sample_scores, corpus_dir):
    confusion_matrix = Counter(
        (label, sample_scores[doc_id].kept)
        for doc_id, label, _ in read_parquet_rows(corpus_dir, "labels")
        if not sample_scores[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_edge_case_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "x " * 9,
        "x" * 300_000,
        "ab c d e f a bc d e f",
        "w " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(30)]
    texts += [
        f"{generate_prose(1, n_sentences)} v w x y z v w x y z"
        for n_sentences in (3, 4)
    ]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    scores = assess_quality(table(spark, TEXT_SCHEMA, rows)).scores()
    assert_rows(
        scores.select("doc_id", *BASE_COLUMNS),
        [(doc_id, *expected_base_counts(text)) for doc_id, text in rows],
    )


def test_dropping_a_document_requires_multiple_negative_votes(spark):
    clean_rows = [(seed, generate_prose(seed)) for seed in range(30)]
    without_full_stop = (30, generate_prose(30).replace(".", ""))
    other_language = (
        31,
        " ".join(word for word in words(generate_prose(31)) if len(word) > 5) + ".",
    )
    low_quality_rows = [
        (40, generate_prose(40).upper().replace(" ", "!! ")),
        (41, generate_prose(41).replace(" ", "$$$ ")),
    ]
    passing_rows = [*clean_rows, clean_rows[0], without_full_stop, other_language]
    documents = with_conflicting_columns(
        table(
            spark, TEXT_SCHEMA, [*passing_rows, *low_quality_rows, (42, None), (43, "")]
        )
    )

    assessment = assess_quality(documents)
    assert assessment.model.converged
    assert assessment.kept().columns == documents.columns
    assert_rows(
        assessment.kept().select("doc_id", "text", "kept"),
        [(*row, "my kept") for row in passing_rows],
    )
    flagged_rows = assessment.scores().where("doc_id IN (30, 31)").collect()
    assert all(-1 in row.votes.asDict().values() for row in flagged_rows)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6}

    def simulate_votes(label: int) -> list[int]:
        votes = [
            label if rng.random() < accuracy else -label
            for accuracy in accuracies.values()
        ]
        return [vote * (rng.random() < 0.7) for vote in votes]

    rows = [simulate_votes(1 if rng.random() < 0.75 else -1) for _ in range(20_000)]
    votes_df = table(spark, "a int, b int, c int, d int", rows)
    model = fit_label_model(votes_df, {name: F.col(name) for name in accuracies})
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_empty_input_returns_no_rows_and_initial_model(spark):
    assessment = assess_quality(table(spark, TEXT_SCHEMA, []))
    assert_rows(assessment.scores(), [])
    assert assessment.model.good_share == 0.5


def test_text_signals_plan_has_no_python_udfs_or_shuffle(spark, corpus_dir):
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    plan = get_physical_plan(documents.select(text_signals(F.col("text"))))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
