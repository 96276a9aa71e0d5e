"""Tests for directory trees of small and large repositories, using synthetic listings."""

import pytest

from repocensus.distributed.skew import spread_join
from repocensus.operators import trees
from tests.support import assert_rows, create_dataframe, listing_rows

EDGE_CASE_LISTINGS = {
    "1/r": [
        "pom.xml",
        "pom.xml",
        "7\ta/POM.XML",
        "a/b/c/x.cs",
        "a//y",
        None,
        "",
        "lost/x ",
    ],
    "2/r": ["mode 7\fa/b/c/x.cs", "a/b/", "/z", "é/ü/x.cs", "lost/y\r"],
    "1/s": ["outside", "n/o/x", "m/composer.json", "m/o/x"],
    "1/bare": ["d/x.cs"],
    "1/blank": [None],
}


@pytest.fixture(
    params=[(100, 1), (100, 2), (1, 500), (1, 1)],
    ids=[
        "all small",
        "one large by its share",
        "all large",
        "more large than are tracked",
    ],
)
def odd_lines(request, spark, monkeypatch):
    rows_per_task, max_hot_keys = request.param
    monkeypatch.setattr(trees, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(trees, "MAX_HOT_KEYS", max_hot_keys)
    null_repo_rows = [("1/", None, "pom.xml", None)] * 2
    return create_dataframe(
        spark, "listing_lines", listing_rows(EDGE_CASE_LISTINGS) + null_repo_rows
    )


@pytest.fixture
def all_small(monkeypatch) -> None:
    """Simulate a large corpus, where no repository's share of the rows makes it a hot key."""
    monkeypatch.setattr(trees, "MAX_HOT_KEYS", 1)


def test_module_tree_is_independent_of_skew_thresholds(odd_lines):
    expected = [("r", "", None, 0, 3), ("r", "a/", "", 1, 4), ("s", "m/", None, 0, 2)]
    assert_rows(trees.compute_module_tree(odd_lines), expected)


def test_folder_totals_are_independent_of_skew_thresholds(odd_lines):
    expected = [
        ("r", "", 0, 7, 1, 2),
        ("r", "/", 1, 1, 1, 0),
        ("r", "a/", 1, 4, 1, 1),
        ("r", "a//", 2, 1, 1, 0),
        ("r", "a/b/", 2, 2, 1, 1),
        ("r", "a/b/c/", 3, 1, 1, 1),
        ("r", "é/", 1, 1, 0, 1),
        ("r", "é/ü/", 2, 1, 1, 1),
        ("s", "", 0, 4, 1, 0),
        ("s", "m/", 1, 2, 1, 0),
        ("s", "m/o/", 2, 1, 1, 0),
        ("s", "n/", 1, 1, 0, 0),
        ("s", "n/o/", 2, 1, 1, 0),
        ("bare", "", 0, 1, 0, 1),
        ("bare", "d/", 1, 1, 1, 1),
        (None, "", 0, 1, 1, 0),
    ]
    assert_rows(trees.compute_folder_totals(odd_lines), expected)


def test_folders_below_deepest_module_are_pruned_before_join(
    spark, monkeypatch, all_small
):
    join_input_rows = []

    def spy_on_join(df, *args):
        join_input_rows.extend(df.select("repo_id", "home", "folder").collect())
        return spread_join(df, *args)

    monkeypatch.setattr(trees, "spread_join", spy_on_join)
    source_files = [f"m/src/{i}/x" for i in range(20)]
    listings = {"r": ["m/pom.xml", *source_files], "s": source_files}
    lines_df = create_dataframe(spark, "listing_lines", listing_rows(listings))
    assert_rows(trees.compute_module_tree(lines_df), [("r", "m/", None, 0, 21)])
    assert_rows(join_input_rows, [("r", "m/", ""), ("r", "m/", "m/")])
