"""Tests for sketches, models and template mining, using error bounds for approximate results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from repocensus.models import issue_likelihood
from repocensus.models.build_tool import suggest_build_tools, train_build_tool_model
from repocensus.models.issue_likelihood import score_repos, train_issue_model
from repocensus.operators import sketches
from repocensus.operators.templates import mine_templates
from repocensus.plans import estimates, logs
from repocensus.plans.equivalent_sql import load_sql, with_shared_ctes
from repocensus.sources.tables import read_table
from tests.support import (
    assert_rows,
    connect_duckdb,
    create_dataframe,
    listing_rows,
    log_rows,
)


def run_sql(duck, query: str) -> list[tuple]:
    return duck.execute(with_shared_ctes(query)).fetchall()


def area_under_roc(rows) -> float:
    negatives = sorted(row.score for row in rows if row.has_issues is False)
    positives = [row.score for row in rows if row.has_issues]
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / 2 / len(negatives) / len(positives)


def test_distinct_estimates_are_exact_on_small_tables(spark, data_dir, duck):
    exact_counts = run_sql(
        duck,
        "SELECT extension, count(*), count(DISTINCT repo_id), count(DISTINCT entry) "
        "FROM entries WHERE extension IS NOT NULL GROUP BY extension",
    )
    assert_rows(estimates.approx_repos_per_extension(spark, data_dir), exact_counts)


def test_distinct_estimates_are_within_tolerance_and_unaffected_by_duplicates_or_merges(
    spark,
):
    lines_df = spark.range(300_000).select(
        "id",
        F.format_string("r%d", F.floor(F.col("id") / 3)).alias("repo_id"),
        F.format_string("1 f%d.cs", "id").alias("line"),
    )
    baseline = sketches.estimate_extension_counts(
        sketches.extension_summaries(lines_df)
    ).first()
    assert baseline.repo_estimate == pytest.approx(100_000, rel=0.05)
    assert baseline.path_estimate == pytest.approx(300_000, rel=0.05)

    crawl_dfs = [
        lines_df.filter("id < 200000").coalesce(1),
        lines_df.filter("id >= 50000").repartition(5),
    ]
    merged_df = sketches.merge_extension_summaries(
        *map(sketches.extension_summaries, crawl_dfs)
    )
    assert sketches.estimate_extension_counts(merged_df).first() == (
        "cs",
        450_000,
        *baseline[2:],
    )
    single_partition_df = sketches.extension_summaries(
        lines_df.union(lines_df).coalesce(1)
    )
    assert sketches.estimate_extension_counts(single_partition_df).first() == (
        "cs",
        600_000,
        *baseline[2:],
    )


def assert_frequent_names(estimated_counts: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= total / 1000
    } <= set(estimated_counts)
    for name, estimate in estimated_counts.items():
        assert (
            exact_counts[name] >= total / 2000
            and abs(estimate - exact_counts[name]) <= total / 2000
        )


def test_frequent_name_estimates_are_within_error_bounds(spark, data_dir, duck):
    exact_counts = run_sql(
        duck,
        "SELECT file_name, count(*) FROM entries WHERE file_name <> '' GROUP BY ALL",
    )
    estimated_counts = estimates.approx_frequent_file_names(spark, data_dir).collect()
    assert_frequent_names(dict(estimated_counts), dict(exact_counts))


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    names = [f"once{i}" for i in range(300_000)]
    names += [f"often{count}" for count in range(100, 500, 5) for _ in range(count)]
    random.Random(1).shuffle(names)
    lines_df = create_dataframe(
        spark, "repo_id string, line string", [("r", f"1 src/{name}") for name in names]
    )
    assert_frequent_names(
        dict(sketches.estimate_frequent_file_names(lines_df).collect()), Counter(names)
    )


def test_quantile_estimates_are_within_rank_error_bounds(spark, data_dir, duck):
    query = "SELECT rule_id, list(entry_point_count), list(issue_count) FROM all_runs GROUP BY ALL"
    exact = {
        (rule, metric): sorted(values)
        for rule, *metric_values in run_sql(duck, query)
        for metric, values in zip(["entry_points", "issues"], metric_values)
    }
    rows = estimates.approx_rule_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in exact.items()],
    )
    for row in rows:
        values = exact[row.rule_id, row.metric]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_models_return_label_and_prediction_for_every_repo(spark, data_dir, duck):
    tool_predictions = estimates.build_tool_classifier(spark, data_dir).collect()
    known_tags = run_sql(
        duck,
        "SELECT repo_id, if(count(DISTINCT tag) = 1, min(tag), NULL) FROM entries LEFT JOIN "
        "(VALUES ('pom.xml', 'pom'), ('build.gradle', 'gradle'), ('composer.json', 'composer')) "
        "markers (folded, tag) USING (folded) GROUP BY repo_id",
    )
    assert_rows([row[:2] for row in tool_predictions], known_tags)
    assert all(
        row.predicted_tag and 0 <= row.confidence <= 1 for row in tool_predictions
    )

    scores = estimates.issue_likelihood_model(spark, data_dir).collect()
    labels_query = "SELECT repo_id, max(issue_count) > 0 FROM repos LEFT JOIN runs USING (repo_id) GROUP BY 1"
    assert_rows([row[:2] for row in scores], run_sql(duck, labels_query))
    assert all(0 <= row.score <= 1 for row in scores)


def test_build_tool_model_beats_majority_baseline_and_scores_new_listings(
    spark, test_data, tmp_path
):
    data_dir = str(test_data / "sf0.01")
    rows = estimates.build_tool_classifier(spark, data_dir, str(tmp_path)).collect()
    labelled = [row for row in rows if row.known_tag]
    accuracy = sum(row.known_tag == row.predicted_tag for row in labelled) / len(
        labelled
    )
    baseline_accuracy = max(Counter(row.known_tag for row in labelled).values()) / len(
        labelled
    )
    assert accuracy >= baseline_accuracy + 0.2
    assert spark.read.json(f"{tmp_path}/metrics").first().accuracy == pytest.approx(
        accuracy
    )

    php_files = [f"src/{i}.php" for i in range(30)]
    new_listings_df = create_dataframe(
        spark, "listing_lines", listing_rows({"new": php_files})
    )
    assert (
        suggest_build_tools(new_listings_df, str(tmp_path)).first().predicted_tag
        == "composer"
    )


def test_build_tool_model_has_no_label_leakage(spark, tmp_path):
    # Each repository has a unique extension, so a model trained on it would memorize its label.
    markers = ["pom.xml", "build.gradle", "composer.json"]
    repos = {f"r{i}": [markers[i % 3], *[f"a.only{i}"] * 50] for i in range(90)}
    predictions_df = train_build_tool_model(
        create_dataframe(spark, "listing_lines", listing_rows(repos)), str(tmp_path)
    )
    assert predictions_df.filter("known_tag = predicted_tag").count() < 45


def test_single_labelled_repo_yields_predictions_only_for_other_repos(spark, tmp_path):
    repos = {
        "known": ["pom.xml", "A.java"],
        **{f"r{i}": ["A.java"] * i for i in range(1, 9)},
    }
    predictions_df = train_build_tool_model(
        create_dataframe(spark, "listing_lines", listing_rows(repos)), str(tmp_path)
    )
    expected = [(repo, None if repo == "known" else "pom") for repo in repos]
    assert_rows(predictions_df.select("repo_id", "predicted_tag"), expected)


def test_issue_model_ranks_unseen_repositories(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.1")
    rows = estimates.issue_likelihood_model(spark, data_dir, str(tmp_path)).collect()
    assert area_under_roc(rows) >= 0.6
    metrics = spark.read.json(f"{tmp_path}/metrics").first()
    assert metrics.converged
    assert metrics.area_under_roc == pytest.approx(area_under_roc(rows))

    new_listings_df = read_table(spark, str(test_data / "sf0.001"), "listing_lines")
    assert all(
        0 < row.score < 1
        for row in score_repos(new_listings_df, str(tmp_path)).collect()
    )


def test_issue_model_handles_single_class_labels(spark, tmp_path):
    repos = {f"r{i}": ["A.java"] * i for i in range(1, 9)}
    run_lines = ["[INFO] rule: A, entrypoints: 1", "[INFO] rule: A done"]
    scores_df = train_issue_model(
        create_dataframe(spark, "listing_lines", listing_rows(repos)),
        create_dataframe(
            spark, "log_lines", log_rows({f"{repo}.log": run_lines for repo in repos})
        ),
        str(tmp_path),
    )
    assert all(
        row.has_issues is False and 0 <= row.score < 0.5 for row in scores_df.collect()
    )


def test_rare_extension_can_change_prediction(spark, tmp_path):
    common_files = [f"a.common{i}" for i in range(200)]
    repos = {f"p{i}": ["pom.xml", *common_files, f"a.p{i}"] for i in range(20)}
    repos |= {f"g{i}": ["build.gradle", *common_files, f"a.g{i}"] for i in range(10)}
    repos["g0"].append("a.rare")
    train_build_tool_model(
        create_dataframe(spark, "listing_lines", listing_rows(repos)), str(tmp_path)
    )
    new_rows = listing_rows(
        {"without": common_files, "with": [*common_files, "b.rare"]}
    )
    predictions_df = suggest_build_tools(
        create_dataframe(spark, "listing_lines", new_rows), str(tmp_path)
    )
    assert_rows(
        predictions_df.drop("confidence"), [("without", "pom"), ("with", "gradle")]
    )


def create_issue_logs(spark, issue_counts: dict[str, int]):
    lines = [
        "[INFO] rule: A, entrypoints: 1",
        "[INFO] rule: A, issues: {}",
        "[INFO] rule: A done",
    ]
    log_files = {
        f"{repo}.log": [line.format(count) for line in lines]
        for repo, count in issue_counts.items()
    }
    return create_dataframe(spark, "log_lines", log_rows(log_files))


def test_identical_listings_get_equal_scores_regardless_of_repo_id(spark, tmp_path):
    identical_listings_df = create_dataframe(
        spark, "listing_lines", listing_rows(dict.fromkeys("abc", ["A.java"]))
    )
    scores_df = train_issue_model(
        identical_listings_df, create_issue_logs(spark, {"a": 1, "b": 0}), str(tmp_path)
    )
    assert_rows(scores_df, [("a", True, 0.5), ("b", False, 0.5), ("c", None, 0.5)])


def test_metrics_report_non_convergence_at_iteration_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(issue_likelihood, "MAX_PASSES", 1)
    repos = {f"r{i}": [f"A.kind{i % 2}", f"A.own{i}"] for i in range(12)}
    logs_df = create_issue_logs(spark, {f"r{i}": i % 2 for i in range(12)})
    train_issue_model(
        create_dataframe(spark, "listing_lines", listing_rows(repos)),
        logs_df,
        str(tmp_path),
    )
    assert not spark.read.json(f"{tmp_path}/metrics").first().converged


def cluster_spread(rows, duck) -> tuple[float, float]:
    """Validate centroid distances and return the within-cluster and total sums of squares."""
    profile = duck.execute(load_sql("repo_language_profile")).fetchall()
    languages = sorted({language for _, language, *_ in profile})
    vectors = defaultdict(lambda: np.zeros(len(languages)))
    file_counts = Counter()
    for repo, language, count, share, _ in profile:
        vectors[repo][languages.index(language)] = share
        file_counts[repo] += count
    assert_rows([row[:2] for row in rows], file_counts.items())
    for row in rows:
        members = [
            vectors[other.repo_id]
            for other in rows
            if other.cluster_id == row.cluster_id
        ]
        distance = math.dist(vectors[row.repo_id], np.mean(members, axis=0))
        assert 0 <= row.cluster_id <= 7 and row.distance == pytest.approx(
            distance, abs=1e-9
        )
    total_ss = len(rows) and np.var(list(vectors.values()), axis=0).sum() * len(rows)
    return sum(row.distance**2 for row in rows), total_ss


def test_cluster_distances_use_unweighted_centroids(spark, data_dir, duck):
    cluster_spread(estimates.repo_language_clusters(spark, data_dir).collect(), duck)


def test_clusters_explain_most_of_the_variance(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    rows = estimates.repo_language_clusters(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    within_ss, total_ss = cluster_spread(rows, connect_duckdb(data_dir))
    assert within_ss <= 0.35 * total_ss
    summaries = spark.read.parquet(f"{tmp_path}/out").collect()
    cluster_sizes = Counter(row.cluster_id for row in rows)
    assert {row.cluster_id: row.repo_count for row in summaries} == cluster_sizes
    assert all(sum(row.mean_shares.values()) == pytest.approx(1) for row in summaries)


def test_templates_count_each_non_protocol_line_once(spark, data_dir, duck):
    [(expected,)] = run_sql(
        duck,
        "SELECT count(line) FROM parsed "
        "WHERE entry_digits IS NULL AND issue_digits IS NULL AND NOT is_done",
    )
    templates = logs.log_template_mining(spark, data_dir).collect()
    assert sum(row.line_count for row in templates) == expected
    assert len(templates) < 50


def test_mining_recovers_templates_and_keeps_novel_message_separate(spark):
    # These log messages are synthetic.
    rng = random.Random(2)

    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    lines = [f"10:0{i % 9} [INFO] entering module {random_word()}" for i in range(300)]
    lines += ["[lane-1] [INFO] entering  module core"] * 500
    lines += [f"[INFO] leaving module {random_word()}" for _ in range(20)]
    lines += [
        f"[WARN] could not link {random_word()} to {random_word()}" for _ in range(10)
    ]
    lines += [
        f"[WARN] could not copy {random_word()} to {random_word()}" for _ in range(200)
    ]
    lines += [f"[DEBUG] walked {i} nodes" for i in range(10)]
    lines += ["[INFO] licence has expired", "[INFO] rule: A done", None]
    rows = log_rows({"p.log": lines})
    templates_df = mine_templates(create_dataframe(spark, "log_lines", rows + rows[:5]))
    assert_rows(
        templates_df.select("log_level", "template", "line_count"),
        [
            ("INFO", "entering module <*>", 800),
            ("INFO", "leaving module <*>", 20),
            ("WARN", "could not link <*> to <*>", 10),
            ("WARN", "could not copy <*> to <*>", 200),
            ("DEBUG", "walked # nodes", 10),
            ("INFO", "licence has expired", 1),
        ],
    )
