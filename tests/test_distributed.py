import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from repocensus.distributed import pairs
from repocensus.distributed.components import find_connected_components
from repocensus.distributed.cover import greedy_set_cover
from repocensus.distributed.ranking import add_running_totals
from repocensus.distributed.skew import spread_join
from tests.support import assert_rows, create_dataframe, session_settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, how):
    keys = ["hot"] * 300 + ["unmatched"] * 100 + [None] * 50 + ["a", "b", "b", "c"]
    skewed_df = create_dataframe(
        spark, "key string, value bigint", [(key, i % 3) for i, key in enumerate(keys)]
    )
    lookup_df = create_dataframe(
        spark, "key string, found bigint", [("hot", 1), ("hot", 2), ("b", 3), (None, 4)]
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = spread_join(skewed_df, lookup_df, ["key"], how, rows_per_task=20)
        assert_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    skewed_df = spark.range(6400, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        int_keys_df = spark.range(3).select(F.col("id").cast("int").alias("key"))
        joined_df = spread_join(skewed_df, int_keys_df, ["key"], rows_per_task=100)
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 6400 and max(partition_sizes.values()) <= 6400 / 4


@pytest.mark.parametrize("rows_per_task", [7, 400, 10_000])
@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_running_totals_are_independent_of_partition_boundaries(
    spark, kind, rows_per_task
):
    rng = random.Random(3)
    expected = []
    for group, size in [
        ("hot", 600),
        ("warm", 90),
        *[(f"cold{i}", 3) for i in range(40)],
    ]:
        values = rng.sample(range(-(2**33), 2**33), size)
        if kind == "string":
            values = [rng.choice("aZé\U0001f600～") + str(value) for value in values]
        weights = [rng.randrange(4) for _ in range(size + 1)]
        expected += [
            (group, value, weight, total, sum(weights))
            for value, weight, total in zip(
                [None, *sorted(values)], weights, accumulate(weights)
            )
        ]
    shuffled = rng.sample(expected, len(expected))
    df = create_dataframe(spark, f"name string, value {kind}, weight bigint", shuffled)
    totals_df = add_running_totals(
        df, ["name"], "value", F.col("weight"), rows_per_task=rows_per_task
    )
    assert_rows(
        totals_df.select(*df.columns, "running_weight", "group_weight"), expected
    )


@pytest.mark.parametrize("tile_items", [4, 512])
def test_cooccurrence_counts_match_brute_force(spark, monkeypatch, tile_items):
    monkeypatch.setattr(pairs, "TILE_ITEMS", tile_items)
    rng = random.Random(5)
    items = ["", "Z", "é", "\U0001f600", "\N{FULLWIDTH TILDE}", *"abcdefghij"]
    groups = [[*rng.sample(items, rng.randrange(7)), f"rare{i}"] for i in range(200)]
    rows = [
        (i, item)
        for i, group in enumerate(groups)
        for item in [*group, *group[:1], None]
    ]
    distinct_df = create_dataframe(spark, "id bigint, item string", rows).distinct()
    members, supports = pairs.filter_frequent_items(distinct_df, "item", 9)
    pair_counts_df = pairs.count_shared_groups(members, supports, "id", "item", 9)

    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    assert_rows(
        pair_counts_df.select("item_a", "item_b", "shared", "support_a", "support_b"),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 9
        ],
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(10_000), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    clique = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *combinations(clique, 2),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in sorted(component)[1:]
    ]
    assert_rows(
        find_connected_components(
            create_dataframe(spark, "a bigint, b bigint", edges + edges[:5])
        ),
        expected,
    )


@pytest.mark.parametrize("leaders_per_pass", [1, 5, 1000])
def test_set_cover_matches_greedy_reference_for_any_candidate_batch_size(
    spark, leaders_per_pass
):
    rng = random.Random(13)
    items = ["", *map(str, range(25))]
    sets = {
        name: set(rng.sample(items, rng.randint(1, 5)))
        for name in ["", *map(str, range(60))]
    }
    rows = [(name, item) for name, members in sets.items() for item in members]

    expected, covered = [], set()
    while covered != set().union(*sets.values()):
        name = min(sets, key=lambda name: (-len(sets[name] - covered), name))
        gain = len(sets[name] - covered)
        expected.append((len(expected) + 1, name, gain, len(covered) + gain))
        covered |= sets[name]
    members = create_dataframe(spark, "owner string, item string", rows)
    assert_rows(
        greedy_set_cover(members, "owner", "item", leaders_per_pass=leaders_per_pass),
        expected,
    )


def test_salted_join_recovers_from_lost_shuffle_output(spark):
    skewed_df = spark.range(3000, numPartitions=6).select(
        "id", (F.col("id") > 100).alias("key")
    )
    lookup_df = create_dataframe(
        spark, "key boolean, name string", [(True, "hot"), (False, "cold")]
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_rdd = spread_join(skewed_df, lookup_df, ["key"], rows_per_task=200).rdd
        sc = spark.sparkContext
        partition_ids = range(joined_rdd.getNumPartitions())
        before_loss = sc.runJob(joined_rdd, list, partition_ids[::2])
        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        after_loss = sc.runJob(joined_rdd, list, partition_ids[1::2])
    assert before_loss and after_loss
    assert sorted(row.id for row in before_loss + after_loss) == list(range(3000))
