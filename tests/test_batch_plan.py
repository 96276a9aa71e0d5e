"""Tests for splitting the analysis backlog into load-balanced batches."""

import random
from collections import defaultdict

import pytest

from repocensus.distributed.balance import assign_balanced_batches
from repocensus.plans.campaign import analysis_batch_plan
from repocensus.plans.equivalent_sql import load_sql, with_shared_ctes
from tests.support import assert_rows, create_dataframe, read_report_lines


def validate_batch_loads(rows, num_batches: int) -> list[int]:
    """Return sorted batch loads, asserting none exceeds the mean by more than its smallest item."""
    weights_by_batch = defaultdict(list)
    for _, weight, batch_no in rows:
        weights_by_batch[batch_no].append(weight)
    mean_load = sum(weight for _, weight, _ in rows) / num_batches
    assert weights_by_batch.keys() <= set(range(1, num_batches + 1))
    assert all(
        sum(weights) - min(weights) <= mean_load
        for weights in weights_by_batch.values()
    )
    return sorted(map(sum, weights_by_batch.values()))


def plan_batch_loads(spark, weights: list[int], num_batches: int) -> list[int]:
    items = [(f"r{i}", weight) for i, weight in enumerate(weights)]
    assigned_df = assign_balanced_batches(
        create_dataframe(spark, "name string, size bigint", items),
        "name",
        "size",
        num_batches,
    )
    assert_rows([row[:2] for row in assigned_df.collect()], items)
    return validate_batch_loads(assigned_df.collect(), num_batches)


@pytest.mark.parametrize(
    ("weights", "batches", "loads"),
    [
        ([], 3, []),
        ([5, 0], 4, [0, 5]),
        ([3, 0, 4] * 20, 1, [140]),
        ([1000] + [1] * 300, 4, [100, 100, 100, 1000]),
        ([7] * 90 + [0] * 9, 3, [210, 210, 210]),
    ],
)
def test_balances_batch_loads(spark, weights, batches, loads):
    assert plan_batch_loads(spark, weights, batches) == loads


def test_balances_long_tailed_weights(spark):
    rng = random.Random(3)
    loads = plan_batch_loads(
        spark, [int(rng.lognormvariate(4, 1.2)) for _ in range(3000)], 8
    )
    assert loads[-1] <= 1.03 * loads[0]


def test_plan_covers_backlog_and_partitions_output_by_batch(
    spark, data_dir, duck, tmp_path
):
    plan_df = analysis_batch_plan(spark, data_dir, f"{tmp_path}/out")
    assert plan_df.dtypes == [
        ("repo_id", "string"),
        ("file_count", "bigint"),
        ("batch_no", "int"),
    ]
    rows = plan_df.collect()
    file_counts = "SELECT repo_id, count(*) FROM files GROUP BY repo_id"
    file_counts = dict(duck.execute(with_shared_ctes(file_counts)).fetchall())
    backlog = [
        repo for repo, *_ in duck.execute(load_sql("analysis_backlog")).fetchall()
    ]
    assert_rows(
        [row[:2] for row in rows], [(repo, file_counts[repo]) for repo in backlog]
    )
    validate_batch_loads(rows, 16)
    for batch_no in {row.batch_no for row in rows}:
        expected = sorted(row.repo_id for row in rows if row.batch_no == batch_no)
        assert read_report_lines(tmp_path / f"out/batch_no={batch_no}") == expected
