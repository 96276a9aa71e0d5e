"""Test that listing diffs bound task size and return the same result regardless of partitioning."""

import re

import pytest

from repocensus.operators import listings
from repocensus.scratch import staged
from tests.support import (
    assert_rows,
    create_dataframe,
    listing_rows,
    get_physical_plan,
    session_settings,
)

PAIRS_SCHEMA = "repo_id string, old_path string, new_path string"


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame staged during the diff."""
    captured_plans = []

    def capture_plan_and_stage(df):
        captured_plans.append(get_physical_plan(df))
        return staged(df)

    monkeypatch.setattr(listings, "staged", capture_plan_and_stage)
    return captured_plans


def test_entries_are_shuffled_without_path_columns_before_aggregation(spark, plans):
    lines_df = create_dataframe(
        spark, "listing_lines", listing_rows({"a/r": ["x"], "b/r": ["y"]})
    )
    plans.append(get_physical_plan(listings.diff_consecutive_listings(lines_df)))
    [shuffle_input] = re.findall(
        r"Exchange hashpartitioning\(.*\bentry#.*\n(.*)", "\n".join(plans)
    )
    assert "Aggregate" not in shuffle_input
    assert not re.search("repo_id|_path", shuffle_input)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_partition_count_scales_with_line_count(spark, plans, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    unchanged = [f"f{number}" for number in range(5 * num_tasks - 1)]
    rows = listing_rows({"a/r": [*unchanged, "x"], "b/r": [*unchanged, "y"]})
    pair = ("r", "a/r", "b/r")
    changes_df = listings.diff_listing_pairs(
        create_dataframe(spark, "listing_lines", rows),
        create_dataframe(spark, PAIRS_SCHEMA, [pair]),
        lines_per_task=10,
    )
    assert_rows(changes_df, [(*pair, "x", "removed"), (*pair, "y", "added")])
    assert re.findall(
        r"hashpartitioning\(.*\bentry#\d+, (\d+)\)", "\n".join(plans)
    ) == [str(num_tasks)]


def test_salted_join_preserves_changes_for_duplicate_and_overlapping_pairs(
    spark, monkeypatch
):
    monkeypatch.setitem(listings.spread_join.__kwdefaults__, "rows_per_task", 1)
    rows = listing_rows(
        {"a/r": ["1 x", "2 x", "k"], "b/r": ["k", "X"], "c/r": [None, ""]}
    )
    pair_ab = ("r", "a/r", "b/r")
    pair_ac = ("r", "a/r", "c/r")
    lines_df = create_dataframe(spark, "listing_lines", rows)
    pairs_df = create_dataframe(spark, PAIRS_SCHEMA, [pair_ab, pair_ab, pair_ac])
    expected = [
        (*pair_ab, "x", "removed"),
        (*pair_ab, "X", "added"),
        (*pair_ac, "x", "removed"),
        (*pair_ac, "k", "removed"),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(listings.diff_listing_pairs(lines_df, pairs_df), expected)
