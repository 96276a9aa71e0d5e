"""Tests for jobs that turn files into reports and tables, including corrupt input handling."""

import bz2
import gzip
import zipfile
import zlib
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repocensus import cli, storage
from repocensus.jobs import line_tables, log_loads, migration
from repocensus.operators import indexers
from repocensus.operators.runs import extract_runs_with_location
from repocensus.sinks.files import unpack_files
from repocensus.sinks.warehouse import (
    SchemaMismatchError,
    append_to_table,
    table_name_for_call,
)
from repocensus.sources.file_systems import FileSystems
from repocensus.sources.files import match_files, read_text, scan_files
from repocensus.sources.scans import is_line, get_unreadable_files
from repocensus.sources.tables import read_table
from tests import plain
from tests.damage import with_corrupt_second_member
from tests.support import (
    as_bytes,
    assert_rows,
    create_dataframe,
    read_report_lines,
    write_files,
)

CORPUS = {
    "a/alpha": ["1 pom.xml", "2 pom.xml", "3 build.gradle", "4 src/A.java"],
    "a/beta": ["1\tPOM.XML", "2 src/B.cs", "3 src/B.cs", "4 src/C.CS"],
    "b/beta": ["1 D.cs", "2 POM.XML"],
    "a/gamma.txt": [
        "1 module/pom.xml",
        "2 pom.xml ",
        "3 Composer.JSON",
        "4 build.gradle.kts",
    ],
    "a/delta": ["1 my pom.xml", "", "2 .cs", "3 LICENSE", "4 buıld.gradle"],
    "a/empty": [],
}
RUN = [
    "[INFO] rule: R1, entrypoints: 3",
    "[INFO] rule: R1, issues: 2",
    "[INFO] rule: R1 done",
]


def truncated_gzip(lines: list[str]) -> bytes:
    return gzip.compress(as_bytes(lines))[:-6]


def make_corrupt_files(lines: list[str], lost: list[str]) -> dict[str, bytes]:
    """Build files in each compression format with ``lines`` intact, followed by corrupt data."""
    intact = as_bytes(lines)
    stored_zip = plain.zip_of(intact, b"no line end", method=zipfile.ZIP_STORED)
    return {
        **{
            f"a/r{suffix}": with_corrupt_second_member(suffix, intact, as_bytes(lost))
            for suffix in (".gz", ".bz2", ".deflate", ".zip")
        },
        "a/junk.gz": gzip.compress(intact) + b"junk",
        "a/stored.zip": stored_zip[: stored_zip.index(b"line end")],
    }


@pytest.fixture
def run(spark, tmp_path):
    """Run a report command over the given files."""

    def run_command(command: str, files: dict, *options: str) -> None:
        write_files(tmp_path / "in", files)
        paths = ["--input", f"{tmp_path}/in/*/*", "--output", f"{tmp_path}/out"]
        cli.main([command, *paths, *options], spark)

    return run_command


@pytest.fixture
def table(spark):
    with table_name_for_call(spark) as name:
        yield name


def test_format_report(run, tmp_path):
    run("formats", CORPUS, "--min-count", "2")
    assert read_report_lines(tmp_path / "out") == [
        "XML: 2",
        "cs: 3",
        "gradle: 2",
        "xml: 4",
    ]


def test_format_report_min_count_defaults_to_1000(run, tmp_path):
    run("formats", {"a/r": ["x a.low"] * 999 + ["x a.high"] * 1000})
    assert read_report_lines(tmp_path / "out") == ["high: 1000"]


def test_format_report_fails_on_unreadable_file(run, tmp_path):
    with pytest.raises(PySparkException, match="Cannot read .*cut.gz"):
        run("formats", {**CORPUS, "a/cut.gz": truncated_gzip(["a.cs"])})
    assert not (tmp_path / "out").exists()


def test_build_tool_reports_include_partially_read_files(spark, run, tmp_path, caplog):
    run("build-tools", {**CORPUS, "a/cut.gz": truncated_gzip(["pom.xml"])})
    assert read_report_lines(tmp_path / "out-pom.txt") == [
        "alpha",
        "beta",
        "cut.gz",
        "delta",
    ]
    assert read_report_lines(tmp_path / "out-gradle.txt") == ["alpha", "delta"]
    (failure,) = spark.read.json(f"{tmp_path}/out-pom-gradle-unreadable").collect()
    assert failure.source_path.endswith("/a/cut.gz") and failure.status == "damaged"
    assert "cut.gz is damaged" in caplog.text


def test_tag_without_repositories_produces_empty_report(run, tmp_path):
    run("build-tools", {"a/r": ["pom.xml"]})
    assert read_report_lines(tmp_path / "out-gradle.txt") == []


def test_marker_report(run, tmp_path):
    run("find-marker", CORPUS)
    assert read_report_lines(tmp_path / "out-composer.txt") == ["gamma.txt"]


def test_reports_with_different_tags_can_share_output_prefix(run, tmp_path):
    run("build-tools", CORPUS)
    run("find-marker", CORPUS, "--marker", "license", "--tag", "licensed")
    assert read_report_lines(tmp_path / "out-licensed.txt") == ["delta"]


def test_marker_index_report(run, tmp_path):
    run("marker-index", CORPUS)
    assert read_report_lines(tmp_path / "out") == [
        "POM.XML: [beta]",
        "pom.xml: [alpha, delta]",
    ]


def test_language_report_excludes_corrupt_files(run, tmp_path):
    run("language-counts", {**CORPUS, "a/cut.gz": truncated_gzip(["a.cs"])})
    assert read_report_lines(tmp_path / "out") == ["beta: 1", "beta: 2", "delta: 1"]


def test_index_all_writes_partitioned_reports(run, tmp_path):
    run("index-all", CORPUS)
    assert read_report_lines(tmp_path / "out/report=gradle") == ["alpha", "delta"]


@pytest.mark.parametrize(
    "command", ["formats", "marker-index", "language-counts", "index-all"]
)
def test_fails_fast_when_report_exists(run, tmp_path, command):
    write_files(tmp_path, {"out/part-0": ["precious"]})
    with pytest.raises(FileExistsError):
        run(command, CORPUS)
    assert not (tmp_path / "out-unreadable").exists()
    assert read_report_lines(tmp_path / "out") == ["precious"]


@pytest.mark.parametrize(
    "command", ["formats", "build-tools", "language-counts", "index-all"]
)
def test_glob_without_matches_raises(run, command):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        run(command, {"too/deep/down": ["pom.xml"]})


@pytest.mark.parametrize(
    "arguments", [["formats", "--input", "x"], ["load-logs", "--table", "x"]]
)
def test_inputs_and_outputs_are_required(spark, arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments, spark)


def test_scan_handles_special_file_names_and_all_codecs(spark, tmp_path):
    text = b"one\r\ntwo"
    names = [".github", "_private", "a:b", "a b+c%20d", "[x]{y}*", "库", ".a:b.crc"]
    files = dict.fromkeys(names, text)
    files |= {"r.gz": gzip.compress(text), "r.bz2": bz2.compress(text)}
    files |= {"r.deflate": zlib.compress(text), "r.zip": plain.zip_of(text)}
    write_files(tmp_path / "a b:%20", {**files, ".r.gz.crc": b"crc\0"})
    lines_df = scan_files(spark, f"{tmp_path}/a b:%20/*").filter(is_line())
    assert_rows(
        lines_df.select("source_name", "line_order", "line"),
        [(name, *line) for name in files for line in [(1, "one"), (2, "two")]],
    )


@pytest.mark.parametrize(
    ("glob", "expected"),
    [
        ("*", ["top"]),
        ("top", ["top"]),
        ("*/x", ["a/x", "b/x"]),
        ("?/deep/*", ["a/deep/x"]),
        ("{a,c}/*", ["a/x"]),
        ("a/**", ["a/x", "a/deep/x", "a/deep/er/y"]),
        ("**/y", ["a/deep/er/y"]),
    ],
)
def test_globs_match_files_but_not_directories(spark, tmp_path, glob, expected):
    write_files(
        tmp_path,
        dict.fromkeys(["top", "a/x", "b/x", "a/deep/x", "a/deep/er/y"], b"abc"),
    )
    matched_df = match_files(spark, f"file://{tmp_path}/{glob}").select(
        "source_path", "size_bytes"
    )
    assert_rows(matched_df, [(f"file:{tmp_path}/{path}", 3) for path in expected])


def test_distributed_listing_finds_all_files(spark, tmp_path):
    paths = [f"{top}/{inner}/r" for top in range(3) for inner in range(150)]
    write_files(tmp_path, dict.fromkeys(paths, b""))
    matched_df = match_files(spark, f"{tmp_path}/*/*/r").select("source_path")
    assert_rows(matched_df, [(f"file:{tmp_path}/{path}",) for path in paths])


def test_reports_written_by_spark_can_be_read_as_input(spark, tmp_path):
    create_dataframe(spark, "line string", [("a",), ("b",)]).write.text(
        f"{tmp_path}/in"
    )
    assert_rows(read_text(spark, f"{tmp_path}/in/*"), [("a",), ("b",)])


def test_file_deleted_after_listing_is_reported_missing(spark, tmp_path):
    write_files(tmp_path, {"stays": ["a"], "goes": ["b"]})
    scan_df = scan_files(spark, f"{tmp_path}/*")
    (tmp_path / "goes").unlink()
    assert_rows(
        get_unreadable_files(scan_df).drop("error"),
        [(f"file:{tmp_path}/goes", "missing")],
    )


def test_splitting_log_across_tasks_preserves_runs_and_line_numbers(spark, tmp_path):
    lines = [
        line.replace("3", str(number))
        for number in range(200)
        for line in [*RUN, "", ""]
    ]
    write_files(tmp_path, {"p.log": lines, "short.log": RUN})
    scan_df = scan_files(spark, f"{tmp_path}/*", range_bytes=101)
    assert scan_df.filter(~is_line()).count() > 100
    runs_df = extract_runs_with_location(
        log_loads.materialize_rule_lines(scan_df).rows, chunk_lines=50
    )
    logs = {f"file:{tmp_path}/p.log": lines, f"file:{tmp_path}/short.log": RUN}
    assert_rows(runs_df, plain.runs(logs))


def test_loading_logs_twice_appends_twice(spark, tmp_path, table):
    logs = {
        "a/p.log": RUN + RUN[:1],
        "b/p.log": RUN[2:],
        "a/cut.log.gz": truncated_gzip(RUN),
    }
    write_files(tmp_path, logs)
    for _ in range(2):
        cli.main(["load-logs", "--input", f"{tmp_path}/*/*", "--table", table], spark)
    assert spark.table(table).columns == [
        "projectName",
        "ruleId",
        "entryPointCount",
        "issueCount",
    ]
    assert_rows(
        spark.table(table), [("p.log", "R1", 3, 2), ("cut.log.gz", "R1", 3, 2)] * 2
    )


def test_malformed_count_aborts_load_unless_quarantined(spark, tmp_path, table):
    malformed = [*RUN, "[INFO] rule: R1, entrypoints: "]
    write_files(tmp_path, {"in/good.log": RUN, "in/bad.log": malformed})
    log_loads.load_logs(spark, f"{tmp_path}/in/good.log", table)
    with pytest.raises(
        PySparkException, match="Malformed count in .*bad.log at line 4"
    ):
        log_loads.load_logs(spark, f"{tmp_path}/in/*", table)
    assert spark.table(table).count() == 1

    options = ["--table", table, "--quarantine", f"{tmp_path}/rejected"]
    cli.main(["load-logs", "--input", f"{tmp_path}/in/*", *options], spark)
    assert_rows(spark.table(table), [("good.log", "R1", 3, 2)] * 2)


def test_load_rejects_table_with_mismatched_schema(spark, tmp_path, table):
    write_files(tmp_path, {"p.log": RUN})
    location = f"{tmp_path}/table"
    spark.range(1).write.parquet(location)
    with pytest.raises(SchemaMismatchError):
        log_loads.load_logs(spark, f"{tmp_path}/p.log", table, location=location)
    spark.catalog.createTable(table, location)
    with pytest.raises(SchemaMismatchError):
        log_loads.load_logs(spark, f"{tmp_path}/p.log", table)
    assert_rows(spark.table(table), [(0,)])


@pytest.mark.parametrize("path", ["../escaped", "/absolute", "a/../../escaped"])
def test_unpack_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="Not a plain relative path"):
        unpack_files(
            create_dataframe(spark, "listing_files", [(path, None, b"x")]),
            f"{tmp_path}/out",
        )


def test_ingested_files_can_be_queried(spark, tmp_path):
    write_files(
        tmp_path / "listings", {**CORPUS, "a/cut.gz": truncated_gzip(["pom.xml"])}
    )
    write_files(tmp_path / "logs", {"alpha.log": RUN, "beta.log": RUN[:2]})
    data_args = ["--data-dir", f"{tmp_path}/data"]
    cli.main(
        ["ingest-listings", "--input", f"{tmp_path}/listings/a/*", *data_args], spark
    )
    cli.main(
        ["ingest-listings", "--input", f"{tmp_path}/listings/b/*", *data_args], spark
    )
    cli.main(["ingest-logs", "--input", f"{tmp_path}/logs/*", *data_args], spark)
    stored_df = spark.read.parquet(f"{tmp_path}/data/listing_lines.parquet")
    assert stored_df.count() == sum(map(len, CORPUS.values()))

    output_args = ["--output", f"{tmp_path}/lists", "--save", f"{tmp_path}/rows"]
    cli.main(["query", "analysis_backlog", *data_args, *output_args], spark)
    assert read_report_lines(tmp_path / "lists/reason=never") == ["delta", "gamma.txt"]
    assert read_report_lines(tmp_path / "lists/reason=unfinished") == ["beta"]
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 3


def test_marker_reports_include_intact_members_of_corrupt_files(run, tmp_path):
    files = make_corrupt_files(["pom.xml", "composer.json"], lost=["build.gradle"])
    names = ["junk.gz", "r.bz2", "r.deflate", "r.gz", "r.zip", "stored.zip"]
    for command in ("build-tools", "find-marker", "marker-index"):
        run(command, files)
    assert read_report_lines(tmp_path / "out-pom.txt") == names
    assert read_report_lines(tmp_path / "out-gradle.txt") == []
    assert read_report_lines(tmp_path / "out-composer.txt") == names
    assert read_report_lines(tmp_path / "out") == [f"pom.xml: [{', '.join(names)}]"]
    assert len(read_report_lines(tmp_path / "out-unreadable")) == 6


def test_count_jobs_never_use_partially_read_files(run, tmp_path):
    files = make_corrupt_files(["A.cs"], lost=["B.cs"])
    with pytest.raises(PySparkException, match="Cannot read .*r.bz2"):
        run("formats", {"a/r.bz2": files["a/r.bz2"]})
    run("language-counts", files)
    assert read_report_lines(tmp_path / "out") == []


def test_load_includes_runs_from_intact_members(spark, tmp_path, table):
    write_files(tmp_path, files := make_corrupt_files(RUN, lost=RUN))
    log_loads.load_logs(spark, f"{tmp_path}/a/*", table)
    assert_rows(spark.table(table), [(path[2:], "R1", 3, 2) for path in files])


def test_all_unreadable_files_are_recorded_and_ingest_is_idempotent(
    spark, tmp_path, table
):
    corrupt_files = {f"in/{number}.gz": truncated_gzip(["x"]) for number in range(15)}
    write_files(tmp_path, {**corrupt_files, "in/sound": RUN})
    expected = [(f"file:{tmp_path}/{path}", "damaged") for path in corrupt_files]
    input_args = ["--input", f"{tmp_path}/in/*"]
    data_dir = f"{tmp_path}/data"

    cli.main(["load-logs", *input_args, "--table", table], spark)
    assert_rows(spark.table(f"{table}_unreadable").drop("error"), expected)
    for kind, name in [("listings", "listing_lines"), ("logs", "log_lines")] * 2:
        cli.main([f"ingest-{kind}", *input_args, "--data-dir", data_dir], spark)
        assert_rows(
            line_tables.read_unreadable(spark, data_dir, name).drop("error"), expected
        )
        assert_rows(read_table(spark, data_dir, name).select("line"), zip(RUN))


@pytest.mark.parametrize(("step", "done"), [("touch", 0), ("rename", 0), ("rename", 1)])
def test_interrupted_ingest_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, step, done
):
    write_files(tmp_path / "in", {**CORPUS, "a/cut.gz": truncated_gzip(["x"])})
    arguments = spark, f"{tmp_path}/in/*/*", f"{tmp_path}/data"
    original_step = getattr(storage, step)
    allowed_calls = iter(range(done))

    def failing_step(*args):
        if next(allowed_calls, None) is None:
            raise OSError("stopped by the test")
        original_step(*args)

    with patch.object(storage, step, failing_step), pytest.raises(
        OSError, match="stopped"
    ):
        line_tables.ingest_listings(*arguments)
    line_tables.ingest_listings(*arguments)
    stored_df = read_table(spark, f"{tmp_path}/data", "listing_lines").select("line")
    assert_rows(stored_df, [(line,) for lines in CORPUS.values() for line in lines])
    assert (
        line_tables.read_unreadable(spark, f"{tmp_path}/data", "listing_lines").count()
        == 1
    )


def test_marker_index_report_pagination(run, tmp_path):
    run(
        "marker-index",
        {f"a/r{number}": ["pom.xml"] for number in range(5)},
        "--page-size",
        "2",
    )
    assert read_report_lines(tmp_path / "out") == [
        f"pom.xml: [{page}]" for page in ("r0, r1", "r2, r3", "r4")
    ]


def test_other_reports_are_written_when_marker_index_fails(run, tmp_path):
    def failing_marker_index(df):
        return df.select(
            F.raise_error("row too large").cast("string").alias("entry"), "repo_id"
        )

    with (
        patch.object(indexers, "marker_index", failing_marker_index),
        pytest.raises(PySparkException, match="row too large"),
    ):
        run("index-all", {**CORPUS, "a/big": ["x.js"] * 1000})
    reports = {
        "formats": ["js: 1000"],
        "pom": ["alpha", "beta", "delta"],
        "gradle": ["alpha", "delta"],
        "composer": ["gamma.txt"],
        "csharp": ["beta: 1", "beta: 2", "delta: 1"],
    }
    assert {
        name: read_report_lines(tmp_path / f"out/report={name}") for name in reports
    } == reports


@pytest.mark.parametrize("more", [[], ["--quarantine"]])
def test_load_creates_table_in_requested_format(spark, tmp_path, table, more):
    write_files(tmp_path, {"p.log": RUN})
    options = [
        "--table",
        table,
        "--table-format",
        "orc",
        "--location",
        f"{tmp_path}/runs",
    ]
    more = more and [*more, f"{tmp_path}/rejected"]
    cli.main(["load-logs", "--input", f"{tmp_path}/p.log", *options, *more], spark)
    assert_rows(spark.read.orc(f"{tmp_path}/runs"), [("p.log", "R1", 3, 2)])


def test_migration_is_idempotent_and_detects_row_mismatches(spark, tmp_path, table):
    rows = [("p", "", 1), ("p", "", 1), ("q", None, 2)]
    append_to_table(
        create_dataframe(spark, "name string, rule string, issues bigint", rows), table
    )
    with table_name_for_call(spark) as target:
        options = [
            "--new-table",
            target,
            "--table-format",
            "orc",
            "--location",
            f"{tmp_path}/new",
        ]
        for _ in range(2):
            cli.main(["migrate-table", "--table", table, *options], spark)
        assert_rows(spark.read.orc(f"{tmp_path}/new"), rows)

        spark.table(table).filter("name = 'p'").limit(1).write.insertInto(target)
        with pytest.raises(migration.MigrationError, match="surplus=1"):
            migration.migrate_table(spark, table, target, "orc")
    assert_rows(spark.table(table), rows)


def test_viewfs_paths_resolve_through_session_mount_table(spark, tmp_path):
    write_files(tmp_path / "in", CORPUS)
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.crawls.link./data", f"file://{tmp_path}")
    paths = [
        "--input",
        "viewfs://crawls/data/in/*/*",
        "--output",
        "viewfs://crawls/data/out",
    ]
    cli.main(["build-tools", *paths], session)
    assert read_report_lines(tmp_path / "out-gradle.txt") == ["alpha", "delta"]


def test_s3_options_are_read_from_session_config(spark):
    # The endpoint and credentials are dummy values.
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "store.invalid")
    session.conf.set("fs.s3a.access.key", "general")
    session.conf.set("fs.s3a.secret.key", "secret")
    session.conf.set("fs.s3a.endpoint.region", "eu-west-1")
    session.conf.set("fs.s3a.bucket.logs.access.key", "of-logs")
    session.conf.set("fs.s3a.bucket.logs.connection.ssl.enabled", "false")
    file_systems = FileSystems.of(session)
    shared = {
        "endpoint_override": "store.invalid",
        "secret_key": "secret",
        "region": "eu-west-1",
    }
    assert file_systems.s3_options("crawl") == {
        **shared,
        "access_key": "general",
        "scheme": "https",
    }
    assert file_systems.s3_options("logs") == {
        **shared,
        "access_key": "of-logs",
        "scheme": "http",
    }
