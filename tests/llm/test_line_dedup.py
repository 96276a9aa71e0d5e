import re

import duckdb

from repocensus.llm import queries
from repocensus.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

NOTICE = "Ünder this line stands a shared notice!!"


def run_line_dedup(spark, rows, **kwargs):
    return drop_common_lines(table(spark, TEXT_SCHEMA, rows), **kwargs)


def test_sample_matches_sql_without_python_udfs(spark, corpus_dir):
    result = queries.common_line_removal(spark, corpus_dir)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        assert_matches_sql(result, conn, queries.COMMON_LINE_REMOVAL_SQL)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_keeps_common_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"first\n{NOTICE}\n\nlast\n"),
        (2, f" \t{NOTICE.replace('this', 'THIS')}\r\n{NOTICE}"),
        (3, NOTICE),
        (4, f"{NOTICE}\n{NOTICE.lower()}\n\N{NO-BREAK SPACE}{NOTICE}"),
        (5, f"{NOTICE}\n{NOTICE}"),
    ]
    expected = [
        (1, "first\n\nlast\n", 5, 1),
        (2, "", 2, 2),
        (3, "", 1, 1),
        (4, f"{NOTICE.lower()}\n\N{NO-BREAK SPACE}{NOTICE}", 3, 1),
        (5, f"{NOTICE}\n{NOTICE}", 2, 0),
    ]
    assert len(NOTICE) == 40
    assert_rows(run_line_dedup(spark, rows), expected)


def test_keeps_lines_below_frequency_or_length_threshold(spark):
    infrequent_line_rows = [(doc_id, f"{NOTICE}\n{NOTICE}") for doc_id in range(4)] * 2
    short_line_rows = [(doc_id, f"  {'😀' * 39}  ") for doc_id in range(10, 20)]
    rows = infrequent_line_rows + short_line_rows
    assert_rows(run_line_dedup(spark, rows).select("doc_id", "text"), rows)


def test_handles_nulls_duplicate_rows_and_duplicate_ids(spark, salted):
    rows = [
        (None, NOTICE),
        (1, f"{NOTICE}\na"),
        (1, f"b\n{NOTICE}"),
        *[(2, NOTICE)] * 2,
    ]
    expected = [
        (None, "", 1, 1),
        (1, "a", 2, 1),
        (1, "b", 2, 1),
        *[(2, NOTICE, 1, 0)] * 2,
    ]
    result = run_line_dedup(spark, [*rows, (3, None), (None, "")], min_documents=3)
    assert_rows(result, [*expected, (3, "", 1, 0), (None, "", 1, 0)])


def test_drops_common_lines_from_large_document(spark):
    text = "\n".join(NOTICE if i % 2 else str(i) for i in range(200_000))
    result = run_line_dedup(spark, [(1, text), (2, NOTICE)], min_documents=2).where(
        "doc_id = 1"
    )
    assert result.first() == (
        1,
        "\n".join(map(str, range(0, 200_000, 2))),
        200_000,
        100_000,
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    documents = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, [(1, f"a\n{NOTICE}"), (2, NOTICE)])
    )
    row = (
        drop_common_lines(documents, min_documents=2)
        .where("doc_id = 1")
        .first()
        .asDict()
    )
    passthrough_values = {name: f"my {name}" for name in CONFLICTING_COLUMNS}
    assert row == passthrough_values | {
        "doc_id": 1,
        "text": "a",
        "n_lines": 2,
        "n_dropped": 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert_rows(run_line_dedup(spark, []), [])
