"""Test the named queries against hand-computed results that are independent of any SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from repocensus.operators import languages
from repocensus.plans.catalog import discover_queries
from tests.support import assert_rows, write_tables
from tests.worked import audits, campaign, corpus, rules

EXAMPLES = {
    name: getattr(module, name)()
    for module in (corpus, rules, campaign, audits)
    for name in discover_queries()
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future per query, run concurrently because one small query leaves cores idle."""
    base_dir = tmp_path_factory.mktemp("worked")

    def run_query(name: str) -> list:
        data_dir = write_tables(base_dir / name, EXAMPLES[name].tables)
        return discover_queries()[name](spark, data_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name].expected)


def test_language_profile_is_unchanged_when_suffixes_exceed_inline_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(languages, "MAX_INLINE_SUFFIXES", 2)
    example = EXAMPLES["repo_language_profile"]
    profile_df = discover_queries()["repo_language_profile"](
        spark, write_tables(tmp_path, example.tables)
    )
    assert_rows(profile_df, example.expected)
