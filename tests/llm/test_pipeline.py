import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from repocensus import storage
from repocensus.scratch import get_shared_folder, staged
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support import assert_rows

FOOTER = "This is the footer that many of the pages share."
ARTICLES = {doc_id: generate_prose(doc_id) for doc_id in range(1, 9)}


def document(doc_id, text, source="big"):
    return doc_id, text, None, source, text and len(text) or None


@pytest.fixture(scope="module")
def documents(spark):
    """Return eight articles plus synthetic junk and duplicates. Article 1 has its own source."""
    rows = [document(1, ARTICLES[1], "a small one"), document(None, ARTICLES[2], None)]
    rows += [
        document(doc_id, f"{ARTICLES[doc_id]}\n{FOOTER}") for doc_id in range(2, 9)
    ] * 2
    rows += [
        document(20, None),
        document(21, ""),
        document(22, generate_prose(22).replace(" ", "$$$ ")),
    ]
    return table(spark, "documents", rows)


@pytest.fixture(scope="module")
def outputs(spark, documents):
    results = {}
    df = with_conflicting_columns(documents)
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = staged(stage(spark, df, "unused"))
    return results


def test_all_stages_except_last_preserve_input_columns(outputs, documents):
    input_df = with_conflicting_columns(documents)
    for result in list(outputs.values())[:-1]:
        assert result.dtypes == input_df.dtypes
        assert (
            result.drop(*documents.columns).first()
            == input_df.drop(*documents.columns).first()
        )


def test_each_stage_consumes_previous_stage_output(outputs):
    def get_doc_ids(stage: str) -> list:
        return sorted(row.doc_id or 0 for row in outputs[stage].collect())

    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == sorted([0, 1, *range(2, 9), *range(2, 9)])
    )
    expected_texts = ARTICLES | {8: f"{ARTICLES[8]}\n{FOOTER}"}
    deduplicated = outputs["simhash_near_dedup"].select("doc_id", "text", "n_chars")
    assert_rows(
        deduplicated,
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )
    assert (
        get_doc_ids("source_mixing")[:3] == [1, 1, 1]
        and len(set(get_doc_ids("source_mixing")[3:])) == 5
    )
    assert get_doc_ids("best_fit_packing") == get_doc_ids("source_mixing")


def test_full_run_matches_stage_by_stage_output(spark, documents, outputs, tmp_path):
    pq.write_table(documents.toArrow(), tmp_path / "documents.parquet")
    columns = ["doc_id", "piece", "length", "ids"]
    scratch_before = set(storage.list_names(spark, get_shared_folder(spark)))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(result.select(columns), outputs["best_fit_packing"].select(columns))
    assert (
        len(scratch_before ^ set(storage.list_names(spark, get_shared_folder(spark))))
        == 1
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, documents, outputs, tmp_path, monkeypatch
):
    pq.write_table(documents.toArrow(), tmp_path / "documents.parquet")
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    stages = corpus_pipeline.STAGES

    def fail_stage(*_):
        raise OSError("stopped by the test")

    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError, match="stopped by the test"):
        corpus_pipeline.run_resumable(spark, data_dir, work_dir)
    with pytest.raises(ValueError, match="cannot go on with"):
        corpus_pipeline.run_resumable(spark, str(tmp_path / "other"), work_dir)

    columns = ["doc_id", "piece", "length", "ids"]
    for patched_stages in (failing_stages[:2] + stages[2:], failing_stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        result = corpus_pipeline.run_resumable(spark, data_dir, work_dir)
        assert_rows(result.select(columns), outputs["best_fit_packing"].select(columns))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(
        table(spark, "documents", []).toArrow(), tmp_path / "documents.parquet"
    )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
