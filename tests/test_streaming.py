"""Tests for streaming output and crash recovery."""

import random
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrameReader

from repocensus import cli, storage
from repocensus.plans import streams
from repocensus.sinks.commits import CommitFolder
from repocensus.sources.tables import SCHEMAS, stream_table
from repocensus.streaming import buckets, levels, listings, runs, stalls
from tests import plain
from tests.support import (
    RECEIVED_AT,
    create_arrow_table,
    assert_rows,
    create_dataframe,
    listing_rows,
    log_rows,
    read_report_lines,
    write_tables,
)

BEGIN = "[INFO] rule: A, entrypoints: {}"
DONE = "[INFO] rule: A done"
ISSUES = "[INFO] rule: A, issues: {}"
FLIP = "[INFO] rule: abandoned, entrypoints: {}"


class StreamHarness:
    """Runs a streaming job against an input directory, one file per micro-batch."""

    def __init__(self, spark, folder, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.inbox.mkdir()

    def land(self, rows) -> None:
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(SCHEMAS[self.table], rows), path)

    def catch_up(self) -> None:
        stream_df = stream_table(
            self.spark, str(self.inbox), self.table, files_per_batch=1
        )
        self.start(stream_df, output=self.output).awaitTermination()

    def deliver(self, rows) -> None:
        self.land(rows)
        self.catch_up()

    def deliver_with_two_crashes(self, rows) -> None:
        """Simulate crashes just before and just after the batch is committed, then recover."""
        original_touch = storage.touch

        def commit_then_crash(*args):
            original_touch(*args)
            raise OSError("stopped by the test")

        self.land(rows)
        for crash in [OSError("stopped by the test"), commit_then_crash]:
            with (
                patch.object(storage, "touch", side_effect=crash),
                pytest.raises(StreamingQueryException, match="stopped by the test"),
            ):
                self.catch_up()
        self.catch_up()

    def latest(self, output: str) -> str:
        return CommitFolder(self.spark, self.output).commits()[-1].path(output)


@contextmanager
def opened_buckets() -> Iterator[set[tuple[int, str, int]]]:
    """Yield a set, populated on exit, of the (commit number, output, bucket) partitions read."""
    buckets_read = set()
    read_parquet = DataFrameReader.parquet
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=read_parquet
    ) as spy:
        yield buckets_read
    matches = re.findall(r"/(\d{8})-[\w-]+/(\w+)/bucket=(\d+)", str(spy.call_args_list))
    buckets_read.update(
        (int(commit), output, int(bucket)) for commit, output, bucket in matches
    )


def log_line(line_number, text, event_time=None, path="p.log"):
    return path, path, line_number, text, event_time, RECEIVED_AT


def test_format_report_updates_after_each_batch(spark, tmp_path):
    start = partial(listings.start_format_counts, min_count=2)
    harness = StreamHarness(spark, tmp_path, "listing_lines", start)
    harness.deliver(listing_rows({"r": ["a.cs", "a.cs", "a.js", "none", None]}))
    assert read_report_lines(harness.latest("report")) == ["cs: 2"]
    harness.deliver_with_two_crashes(listing_rows({"s": ["b.js"]}))
    harness.deliver(listing_rows({"s": ["b.cs"]}))
    assert read_report_lines(harness.latest("report")) == ["cs: 3", "js: 2"]
    assert_rows(spark.read.parquet(harness.latest("changes")), [("cs", 3)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/_checkpoint/offsets/0").read_text()
    )


def test_repo_is_queued_only_in_first_matching_batch(spark, tmp_path):
    markers_df = create_dataframe(
        spark, "build_markers", [("pom.xml", "pom"), ("go.mod", "go")]
    )
    start = partial(listings.start_build_tool_queues, markers=markers_df)
    harness = StreamHarness(spark, tmp_path, "listing_lines", start)
    harness.deliver(listing_rows({"a/r": ["pom.xml", "pom.xml", "x/go.mod"]}))
    assert read_report_lines(f"{harness.latest('queues')}/tag=pom") == ["r"]
    harness.deliver_with_two_crashes(
        listing_rows({"b/r": ["POM.XML", "go.mod"], "b/s": ["pom.xml"]})
    )
    assert read_report_lines(f"{harness.latest('queues')}/tag=pom") == ["s"]
    harness.deliver(listing_rows({"c/s": ["pom.xml"]}))
    queued_df = listings.read_build_tool_queues(spark, harness.output)
    assert_rows(queued_df, [("pom", "r"), ("pom", "s"), ("go", "r")])


def test_language_counts_recover_from_crashes_and_quarantine_corrupt_files(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, "listing_files", listings.start_language_counts
    )
    harness.deliver([("a/r", None, b"A.cs\nA.cs\n"), ("a/gone", None, None)])
    harness.deliver_with_two_crashes(
        [("b/r", None, b"B.cs"), ("b/plain.gz", None, b"C.cs")]
    )
    counts_df = listings.read_language_counts(spark, harness.output)
    assert_rows(counts_df, [("a/r", "r", 2), ("b/r", "r", 1)])
    assert_rows(
        spark.read.json(harness.latest("quarantine")).select("source_path"),
        [("b/plain.gz",)],
    )


def test_late_lines_correct_published_runs(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "log_lines", partial(runs.start_run_table, page_lines=4)
    )

    def read_published_runs():
        runs_df = runs.read_run_table(spark, harness.output)
        return runs_df.select("begin_line", "entry_point_count", "issue_count")

    harness.deliver(
        [log_line(2, BEGIN.format(2)), log_line(6, ISSUES.format(5)), log_line(9, DONE)]
    )
    assert_rows(read_published_runs(), [(2, 2, 5)])
    harness.deliver_with_two_crashes([log_line(1, BEGIN.format(1)), log_line(9, DONE)])
    assert_rows(read_published_runs(), [(1, 1, 5)])
    harness.deliver([log_line(3, DONE)])
    assert_rows(read_published_runs(), [(1, 1, 0)])
    harness.deliver([log_line(4, "not about a rule")])
    assert_rows(read_published_runs(), [(1, 1, 0)])


def test_malformed_count_raises_only_while_inside_a_block(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "log_lines", runs.start_run_table)
    harness.deliver(
        [
            log_line(1, BEGIN.format(1)),
            log_line(3, ISSUES.format("")),
            log_line(4, DONE),
        ]
    )
    assert_rows(runs.read_run_table(spark, harness.output, strict=False), [])
    with pytest.raises(PySparkException, match="Malformed count in p.log at line 3"):
        runs.read_run_table(spark, harness.output).collect()
    harness.deliver([log_line(2, DONE)])
    assert_rows(
        runs.read_run_table(spark, harness.output), [("p.log", 1, "p.log", "A", 1, 0)]
    )


def test_appending_to_log_recomputes_only_trailing_pages(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "log_lines", partial(runs.start_run_table, page_lines=10)
    )
    log = {
        "p.log": [line.format(i) for i in range(40) for line in (BEGIN, ISSUES, DONE)]
    }
    harness.deliver(log_rows(log)[:50])
    harness.deliver(log_rows(log)[50:104])
    with opened_buckets() as buckets_read:
        harness.deliver(log_rows(log)[104:])
    assert {commit for commit, output, _ in buckets_read if output == "lines"} == {1, 2}
    assert_rows(
        spark.read.parquet(harness.latest("pages")).select("page"),
        [(10,), (11,), (12,)],
    )
    assert_rows(runs.read_run_table(spark, harness.output), plain.runs(log))


@pytest.mark.parametrize("start", [runs.start_run_table, stalls.start_stall_watch])
def test_single_log_batch_reads_only_its_bucket(spark, tmp_path, start):
    harness = StreamHarness(spark, tmp_path, "log_lines", start)
    harness.deliver([log_line(1, BEGIN.format(1), path=f"{i}.log") for i in range(99)])
    with opened_buckets() as buckets_read:
        harness.deliver([log_line(2, DONE, path="7.log")])
    (log_bucket,) = (
        create_dataframe(spark, "source_path string", [("7.log",)])
        .select(buckets.log_bucket_id(16))
        .first()
    )
    assert len(list(tmp_path.glob("output/00000000-*/*/bucket=*"))) >= 16
    assert {(commit, bucket) for commit, _, bucket in buckets_read} - {
        (1, log_bucket)
    } == {(0, log_bucket)}


def test_commits_before_compaction_are_not_read(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "log_lines", partial(runs.start_run_table, compact_every=2)
    )
    harness.deliver([log_line(1, BEGIN.format(1))] * 2)
    harness.deliver([log_line(3, DONE)])
    with opened_buckets() as buckets_read:
        harness.deliver([log_line(2, ISSUES.format(9))])
    assert {commit for commit, _, _ in buckets_read} == {1, 2}
    assert_rows(
        runs.read_run_table(spark, harness.output), [("p.log", 1, "p.log", "A", 1, 9)]
    )


def test_late_lines_correct_published_stalls(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "log_lines", partial(stalls.start_stall_watch, compact_every=3)
    )

    def ts(offset_minutes: int) -> datetime:
        return datetime(2025, 3, 9, 1, 45) + timedelta(minutes=offset_minutes)

    def read_published_stalls():
        return stalls.read_stalls(spark, harness.output).drop("source_path")

    initial_rows = [
        log_line(1, BEGIN.format(""), ts(0)),
        log_line(2, None, ts(0)),
        log_line(5, "x", ts(25)),
    ]
    harness.deliver([*initial_rows, log_line(1, "x", ts(34), path="other.log")])
    assert_rows(read_published_stalls(), [(ts(0), ts(25), 2)])
    harness.deliver([log_line(2, "x", ts(35), path="other.log")])
    assert_rows(read_published_stalls(), [(ts(0), ts(25), 2), (ts(25), None, 5)])
    harness.deliver_with_two_crashes(
        [log_line(3, "x", ts(9)), *[log_line(7, FLIP.format(1))] * 2]
    )
    assert_rows(read_published_stalls(), [(ts(9), ts(25), 3)])
    harness.deliver([*initial_rows, log_line(4, "x", ts(16)), log_line(6, DONE)])
    assert_rows(read_published_stalls(), [(ts(25), None, 5)])


def test_run_table_matches_batch_result_with_late_data_duplicates_and_compaction(
    spark, tmp_path
):
    rng = random.Random(4)
    templates = [
        [BEGIN, ISSUES, DONE, FLIP, "noise"],
        [FLIP, ISSUES],
        [BEGIN, DONE, *["noise"] * 12],
    ]
    logs = {
        f"{log_id}.log": [
            rng.choice(templates[log_id % 3]).format(i) for i in range(60)
        ]
        for log_id in range(60)
    }
    rows = log_rows(logs)
    rows = sorted(
        rows + rng.sample(rows, 100), key=lambda row: row[2] + rng.paretovariate(1.5)
    )
    start = partial(runs.start_run_table, page_lines=5, compact_every=3)
    harness = StreamHarness(spark, tmp_path, "log_lines", start)
    for offset in range(0, len(rows), 740):
        harness.land(rows[offset : offset + 740])
    harness.catch_up()
    assert len(CommitFolder(spark, harness.output).commits()) == 3
    assert_rows(runs.read_run_table(spark, harness.output), plain.runs(logs))


def test_hourly_levels_count_late_and_duplicate_lines_once(spark, tmp_path):
    early_hour = datetime(2025, 3, 9, 2)
    late_hour = datetime(2025, 6, 1, 7)
    initial_rows = [
        log_line(line_number, "[INFO] x", late_hour) for line_number in (-1, 0, 63, 64)
    ]
    harness = StreamHarness(
        spark,
        tmp_path,
        "log_lines",
        partial(levels.start_hourly_levels, compact_every=2),
    )
    harness.deliver([*initial_rows, log_line(1, "[INFO] untimed")])
    assert_rows(
        levels.read_hourly_levels(spark, harness.output), [(late_hour, "INFO", 4, 1)]
    )
    harness.deliver_with_two_crashes([log_line(2, None, early_hour.replace(minute=59))])
    harness.deliver(
        [*initial_rows, log_line(63, "[INFO] [ERROR]", late_hour, path="q.log")]
    )
    harness.deliver([log_line(3, "[INFO] untimed")])
    expected = [(late_hour, "INFO", 5, 2), (early_hour, "NONE", 1, 1)]
    assert_rows(levels.read_hourly_levels(spark, harness.output), expected)


def test_large_backfill_recomputes_all_hours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(levels, "MAX_NAMED_HOURS", 1)
    hours = [datetime(2025, 1, 1, hour) for hour in range(3)]
    harness = StreamHarness(spark, tmp_path, "log_lines", levels.start_hourly_levels)
    harness.deliver([log_line(1, "[WARN]", hours[0]), log_line(2, "[WARN]", hours[1])])
    harness.deliver([log_line(3, "[WARN]", hours[1]), log_line(4, "[WARN]", hours[2])])
    expected = [
        (hour, "WARN", line_count, 1) for hour, line_count in zip(hours, [1, 2, 1])
    ]
    assert_rows(levels.read_hourly_levels(spark, harness.output), expected)


def test_cli_starts_and_resumes_stream(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "listing_lines", None)
    data_dir = write_tables(tmp_path / "data", {"build_markers": [("go.mod", "go")]})
    path_args = [
        "--input",
        str(harness.inbox),
        "--output",
        harness.output,
        "--data-dir",
        data_dir,
    ]
    for repos in (["r"], ["r", "s"]):
        harness.land(listing_rows(dict.fromkeys(repos, ["go.mod"])))
        cli.main(["stream", "build-tools", *path_args], spark.newSession())
    assert_rows(
        listings.read_build_tool_queues(spark, harness.output),
        [("go", "r"), ("go", "s")],
    )


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path):
    lines_df = create_dataframe(
        spark, "listing_lines", listing_rows({"r": ["a.cs"] * 1200})
    )
    lines_df.repartition(6).write.parquet(f"{tmp_path}/listing_lines.parquet")
    for _ in range(2):
        counts_df = streams.stream_file_format_counts(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        assert_rows(counts_df, [("cs", 1200)])
    assert len(CommitFolder(spark, f"{tmp_path}/output").commits()) == 3


@pytest.mark.parametrize("commits_before_stop", [0, 2])
def test_single_file_replay_resumes_after_crash(spark, tmp_path, commits_before_stop):
    data_dir = write_tables(
        tmp_path, {"listing_lines": listing_rows({"r": ["a.cs"] * 1200})}
    )
    original_touch = storage.touch
    allowed_commits = iter(range(commits_before_stop))

    def touch_or_crash(*args):
        if next(allowed_commits, None) is None:
            raise OSError("stopped by the test")
        original_touch(*args)

    with patch.object(storage, "touch", touch_or_crash), pytest.raises(
        Exception, match="stopped by"
    ):
        streams.stream_file_format_counts(spark, data_dir, f"{tmp_path}/output")
    for _ in range(2):
        counts_df = streams.stream_file_format_counts(
            spark, data_dir, f"{tmp_path}/output"
        )
        assert_rows(counts_df, [("cs", 1200)])
    assert len(CommitFolder(spark, f"{tmp_path}/output").commits()) == 3


@pytest.mark.parametrize(
    ("start", "table", "change"),
    [
        (runs.start_run_table, "log_lines", {"buckets": 7}),
        (runs.start_run_table, "log_lines", {"page_lines": 2}),
        (stalls.start_stall_watch, "log_lines", {"buckets": 7}),
        (stalls.start_stall_watch, "log_lines", {"limit": timedelta(minutes=1)}),
        (listings.start_format_counts, "listing_lines", {"min_count": 1}),
        (listings.start_language_counts, "listing_files", {"suffix": "/a b.c"}),
    ],
)
def test_stream_rejects_restart_with_incompatible_settings(
    spark, tmp_path, start, table, change
):
    harness = StreamHarness(spark, tmp_path, table, partial(start, **change))
    harness.catch_up()
    harness.catch_up()
    harness.start = start
    with pytest.raises(ValueError, match="cannot go on with"):
        harness.catch_up()
