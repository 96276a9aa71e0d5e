"""Tests for incremental table maintenance: merge order, idempotency and crash recovery."""

from contextlib import contextmanager
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from repocensus import scratch, storage
from repocensus.jobs import backlog, format_counts, name_index, repo_index, rule_results
from repocensus.plans import upkeep
from repocensus.plans.logs import rule_runs_append, rule_runs_resume
from repocensus.sinks.commits import Commit, CommitFolder
from repocensus.sources.tables import read_tables
from tests import awkward, plain
from tests.support import (
    assert_rows,
    create_dataframe,
    listing_rows,
    log_rows,
    read_report_lines,
    write_tables,
)

RUN = ["[INFO] rule: A, entrypoints: 3", "[INFO] rule: A done"]


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_before_publishing():
    """Simulate a crash after the data is written but before the commit is published."""
    with patch.object(storage, "touch", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("upkeep"), awkward.tables(seed=2))


def split_in_half(df):
    in_first_half = F.xxhash64("source_path") > 0
    return df.filter(in_first_half), df.filter(~in_first_half)


def test_repo_index_is_independent_of_merge_order(spark, tables, tmp_path):
    root = str(tmp_path)
    lines_df, files_df = read_tables(spark, tables, "listing_lines", "listing_files")
    first_df, second_df = split_in_half(files_df)
    repo_index.merge_files(second_df, root)
    rows_before_crash = repo_index.read_index(spark, root).collect()
    with stopping_before_publishing():
        repo_index.merge_files(first_df, root)
    assert_rows(repo_index.read_index(spark, root), rows_before_crash)

    repo_index.merge_files(first_df, root)
    repo_index.merge_files(files_df, root)
    repo_index.merge_lines(lines_df, root)
    assert_rows(
        repo_index.read_index(spark, root), upkeep.repo_index_upsert(spark, tables)
    )


def test_format_counts_are_independent_of_batching(spark, tables, tmp_path):
    root = str(tmp_path)
    lines_df, files_df = read_tables(spark, tables, "listing_lines", "listing_files")
    first_df, second_df = split_in_half(files_df)
    format_counts.update_counts_from_files(second_df, root)
    format_counts.update_counts_from_lines(lines_df, root)
    with stopping_before_publishing():
        format_counts.update_counts_from_files(first_df, root)
    format_counts.update_counts_from_files(first_df, root)
    format_counts.update_counts_from_files(files_df, root)

    expected_df = upkeep.file_format_counts_refresh(spark, tables).filter(
        "count_after > 0"
    )
    assert_rows(
        format_counts.read_counts(spark, root),
        expected_df.select("extension", "count_after"),
    )
    assert read_report_lines(
        CommitFolder(spark, root).commits()[-1].path("report")
    ) == ["new: 1000"]


def test_rule_results_are_independent_of_merge_order(spark, tables, tmp_path):
    root = str(tmp_path)
    log_lines_df, history_df = read_tables(spark, tables, "log_lines", "rule_history")
    first_df, second_df = split_in_half(log_lines_df)
    rule_results.merge_logs(second_df, root)
    rule_results.merge_history(history_df, root)
    rows_before_crash = rule_results.read_results(spark, root).collect()
    with stopping_before_publishing():
        rule_results.merge_logs(first_df, root)
    assert_rows(rule_results.read_results(spark, root), rows_before_crash)

    rule_results.merge_logs(first_df, root)
    rule_results.merge_logs(second_df, root)
    assert_rows(
        rule_results.read_results(spark, root),
        upkeep.rule_results_upsert(spark, tables),
    )


def test_second_load_appends_runs_but_not_history(spark, tmp_path):
    history_row = ("p.log", "A", 3, 0)
    table_rows = {
        "log_lines": log_rows({"q.log": RUN}),
        "rule_history": [history_row, history_row],
    }
    data_dir = write_tables(tmp_path, table_rows)
    rule_runs_append(spark, data_dir, f"{tmp_path}/runs")
    runs_df = rule_runs_append(spark, data_dir, f"{tmp_path}/runs")
    assert_rows(runs_df, [history_row, ("q.log", "A", 3, 0)] * 2)


def test_history_compaction_is_not_committed_if_rows_are_lost(spark, tmp_path):
    history_df = create_dataframe(
        spark, "rule_history", [("p", "A", 1, 0), ("p", "A", 1, 0), ("p", "", 1, 0)]
    )
    with (
        patch.object(Commit, "write", lambda _, __, df: df.limit(1)),
        pytest.raises(ValueError, match="its source 3 rows"),
    ):
        rule_results.compact_history(history_df, str(tmp_path))
    assert CommitFolder(spark, str(tmp_path)).commits() == []


def test_backlog_resumes_after_interruption(spark, tmp_path):
    root = str(tmp_path)
    logs = {f"logs/{i}.log": RUN * (i % 3) + ["noise"] for i in range(12)}
    log_lines_df = create_dataframe(spark, "log_lines", log_rows(logs))
    assert backlog.load_backlog(log_lines_df, root, commits=3, stop_after=1) == 1
    loaded_logs = {
        path: logs[path] for (path,) in backlog.read_loaded_logs(spark, root).collect()
    }
    assert 0 < len(loaded_logs) < len(logs)

    with stopping_before_publishing():
        backlog.load_backlog(log_lines_df, root)
    assert_rows(backlog.read_loaded_runs(spark, root), plain.runs(loaded_logs))

    # Add logs that sort before and after the loaded ones, and corrupt those so a reread would fail.
    logs |= {"a.log": RUN, "z.log": RUN}
    malformed_logs = dict.fromkeys(loaded_logs, ["[INFO] rule: A, entrypoints: "])
    log_lines_df = create_dataframe(spark, "log_lines", log_rows(logs | malformed_logs))
    assert backlog.load_backlog(log_lines_df, root, commits=2) == 2
    assert backlog.load_backlog(log_lines_df, root) == 0
    assert_rows(backlog.read_loaded_runs(spark, root), plain.runs(logs))
    assert_rows(backlog.read_loaded_logs(spark, root), [(path,) for path in logs])


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="Another job"
    ), folder.commit() as slow_commit:
        slow_commit.write("rows", spark.range(1))
        with folder.commit() as fast_commit:
            fast_commit.write("rows", spark.range(5, 6))
    assert_rows(folder.read_all("rows", "id bigint"), [(5,)])


def test_name_index_supports_lookup_by_file_name(spark, tmp_path):
    repos = {f"r{i:03d}": ["1 docs/README", f"1 only{i}"] for i in range(201)}
    index_path = f"{tmp_path}/index"
    pages_df = name_index.write_name_index(
        create_dataframe(spark, "listing_lines", listing_rows(repos)), index_path
    )
    page_sizes_df = pages_df.filter("file_name = 'README'").select(
        "page_no", F.size("repo_ids")
    )
    assert_rows(page_sizes_df, [(1, 100), (2, 100), (3, 1)])
    assert_rows(
        name_index.find_repos_by_file_name(spark, index_path, "README"),
        [(repo,) for repo in repos],
    )


def test_scratch_data_is_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in scratch.staged(spark.range(1)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_backlog_uses_two_commits_when_last_log_has_most_lines(spark, tmp_path):
    logs = {"a.log": [*RUN, "x"], "b.log": [*RUN, "x"], "c.log": [*RUN, "x"] * 3}
    data_dir = write_tables(tmp_path / "data", {"log_lines": log_rows(logs)})
    assert_rows(rule_runs_resume(spark, data_dir, f"{tmp_path}/out"), plain.runs(logs))
    assert len(CommitFolder(spark, f"{tmp_path}/out").commits()) == 2


def test_operator_cleans_up_only_its_intermediate_data(spark):
    input_df = scratch.staged(spark.range(3))
    intermediate_dfs = []

    @scratch.keeps_only_its_result
    def sum_self_union(df):
        intermediate_dfs.append(scratch.staged(df.union(df)))
        return intermediate_dfs[0].agg(F.sum("id"))

    assert_rows(sum_self_union(input_df), [(6,)])
    assert not storage.exists(spark, intermediate_dfs[0].inputFiles()[0])
    assert input_df.count() == 3
