"""Test queries on landed files against a pure Python reference that decodes each file."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from repocensus.jobs.line_tables import read_unreadable
from repocensus.plans import landing, streams, upkeep
from tests import plain
from tests.support import assert_rows, base_name, listing_rows, read_report_lines

MARKERS = {"pom": "pom.xml", "gradle": "build.gradle", "composer": "composer.json"}


def decode_files(duck, table: str) -> dict[str, tuple[str, list[str]]]:
    files = duck.execute(f"SELECT source_path, content FROM {table}").fetchall()
    return {path: plain.decode(path, content) for path, content in files}


def sound(files: dict) -> dict[str, list[str]]:
    return {path: lines for path, (status, lines) in files.items() if status == "sound"}


def unreadable(files: dict) -> list[tuple]:
    return [(path, status) for path, (status, _) in files.items() if status != "sound"]


def find_marker_variants(lines: list[str], tag: str) -> set[str]:
    pattern = re.compile(re.escape(MARKERS[tag]), re.IGNORECASE)
    return set(filter(pattern.fullmatch, map(plain.entry, lines)))


def count_csharp_files(lines: list[str]) -> int:
    return sum(plain.entry(line).endswith(".cs") for line in lines)


def count_extensions(listings) -> Counter:
    counts = Counter(plain.extension(line) for lines in listings for line in lines)
    del counts[None]
    return counts


def get_latest_listings(duck, *, with_landed: bool) -> dict[str, tuple]:
    listings = duck.execute(
        "SELECT max(listed_at), source_path, false, repo_id, list(coalesce(line, '')) "
        "FROM listing_lines GROUP BY source_path, repo_id"
    ).fetchall()
    if with_landed:
        mtimes = dict(
            duck.execute(
                "SELECT source_path, modified_at FROM listing_files"
            ).fetchall()
        )
        for path, lines in sound(decode_files(duck, "listing_files")).items():
            repo = re.sub(r"\.(gz|bz2|deflate|zip)$", "", base_name(path))
            listings.append((mtimes[path], path, True, repo, lines))
    listings.sort(key=lambda listing: (listing[0] or datetime.min, *listing[1:3]))
    return {
        repo: (path, listed_at, lines) for listed_at, path, _, repo, lines in listings
    }


@pytest.fixture
def listings(duck):
    return decode_files(duck, "listing_files")


@pytest.fixture
def logs(duck):
    return decode_files(duck, "log_files")


def test_scan_file_lines(spark, data_dir, listings, tmp_path):
    expected = [
        (path, line_no, base_name(path), line)
        for path, lines in sound(listings).items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(landing.scan_file_lines(spark, data_dir, f"{tmp_path}/out"), expected)
    assert_rows(landing.scan_text(spark, data_dir), [row[-1:] for row in expected])
    stored_df = spark.read.schema("source_path string, kind string").parquet(
        f"{tmp_path}/out"
    )
    assert_rows(
        stored_df.filter("kind IN ('damaged', 'missing')"), unreadable(listings)
    )


def test_scan_skip_unreadable(spark, data_dir, listings, logs, tmp_path):
    report_df = landing.scan_skip_unreadable(spark, data_dir, f"{tmp_path}/out")
    stored = spark.read.schema("source_path string, line string, error string")
    stored = stored.parquet(f"{tmp_path}/out").collect()
    line_counts = Counter(row.source_path for row in stored if row.line is not None)
    expected = [
        (
            area,
            path,
            status,
            len(lines) if status == "sound" else None,
            line_counts[path],
        )
        for area, files in [("listings", listings), ("logs", logs)]
        for path, (status, lines) in files.items()
    ]
    assert_rows(report_df, expected)
    assert all(
        line_counts[path] == len(lines)
        for path, lines in sound(listings | logs).items()
    )
    error_paths = {row.source_path for row in stored if row.error}
    assert error_paths == {path for path, _ in unreadable(listings | logs)}


def test_index_listing_files(spark, data_dir, listings, tmp_path):
    if not listings:
        with pytest.raises(FileNotFoundError, match="No file matches"):
            landing.index_listing_files(spark, data_dir)
        return
    files = [(base_name(path), lines) for path, lines in sound(listings).items()]
    index = defaultdict(set)
    for repo, lines in files:
        for variant in find_marker_variants(lines, "pom"):
            index[variant].add(repo)
    formats = count_extensions(lines for _, lines in files)
    expected = [
        *[
            ("formats", f"{name}: {count}")
            for name, count in formats.items()
            if count >= 1000
        ],
        *{
            (tag, repo)
            for repo, lines in files
            for tag in MARKERS
            if find_marker_variants(lines, tag)
        },
        *[
            ("pom_index", f"{name}: [{', '.join(sorted(repos))}]")
            for name, repos in index.items()
        ],
        *[
            ("csharp", f"{repo}: {n}")
            for repo, lines in files
            if (n := count_csharp_files(lines))
        ],
    ]
    assert_rows(
        landing.index_listing_files(spark, data_dir, f"{tmp_path}/out"), expected
    )
    unreadable_df = spark.read.json(f"{tmp_path}/out-unreadable").select(
        "source_path", "status"
    )
    assert_rows(unreadable_df, unreadable(listings))
    pom_repos = sorted(line for report, line in expected if report == "pom")
    assert read_report_lines(tmp_path / "out" / "report=pom") == pom_repos


def test_ingest_landed_listings(spark, data_dir, duck, listings, tmp_path):
    mtimes = dict(
        duck.execute("SELECT source_path, modified_at FROM listing_files").fetchall()
    )
    existing = duck.execute("FROM listing_lines").fetchall()
    new_paths = sound(listings).keys() - {row[0] for row in existing}
    added = listing_rows({path: listings[path][1] for path in new_paths}, mtimes)
    assert_rows(
        landing.ingest_landed_listings(spark, data_dir, str(tmp_path)), existing + added
    )
    unreadable_df = read_unreadable(spark, str(tmp_path), "listing_lines")
    assert_rows(unreadable_df.drop("error"), unreadable(listings))


def test_load_log_files(spark, data_dir, logs, tmp_path):
    valid_logs = {
        path: lines for path, lines in sound(logs).items() if plain.can_load(lines)
    }
    assert_rows(
        landing.load_log_files(spark, data_dir, str(tmp_path)), plain.runs(valid_logs)
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/runs"),
        [run[2:] for run in plain.runs(valid_logs)],
    )
    assert_rows(
        spark.read.schema("source_path string, reason string").json(
            f"{tmp_path}/quarantine"
        ),
        unreadable(logs)
        + [(path, "bad count") for path in sound(logs) if path not in valid_logs],
    )


def test_log_count_validation(spark, data_dir, logs):
    expected = []
    for path, lines in sound(logs).items():
        used = {
            (line_no, "entrypoints" if line_no == block.begin_line else "issues")
            for block in plain.blocks(lines)
            for line_no in block.digits
        }
        for line_no, line in enumerate(lines, 1):
            for kind, pattern in [
                ("entrypoints", plain.BEGIN),
                ("issues", plain.ISSUES),
            ]:
                if (match := pattern.search(line)) and not plain.is_valid(match[2]):
                    error = "overflow" if match[2] else "empty"
                    expected.append(
                        (path, line_no, kind, match[2], error, (line_no, kind) in used)
                    )
    assert_rows(landing.log_count_validation(spark, data_dir), expected)


def test_repo_index_upsert(spark, data_dir, duck):
    expected = [
        (
            repo,
            path,
            listed_at,
            sum(plain.entry(line) != "" for line in lines),
            count_csharp_files(lines),
        )
        + tuple(bool(find_marker_variants(lines, tag)) for tag in MARKERS)
        for repo, (path, listed_at, lines) in get_latest_listings(
            duck, with_landed=True
        ).items()
    ]
    assert_rows(upkeep.repo_index_upsert(spark, data_dir), expected)


def test_file_format_counts_refresh(spark, data_dir, duck):
    before, after = (
        count_extensions(
            lines
            for *_, lines in get_latest_listings(duck, with_landed=landed).values()
        )
        for landed in (False, True)
    )
    expected = [
        (name, before[name], after[name], after[name] >= 1000)
        for name in before | after
    ]
    assert_rows(upkeep.file_format_counts_refresh(spark, data_dir), expected)


def test_stream_language_file_counts(spark, data_dir, listings, tmp_path):
    files = sound(listings)
    counts = [
        (path, base_name(path), count_csharp_files(lines))
        for path, lines in files.items()
    ]
    expected = [row for row in counts if row[2]]
    assert_rows(
        streams.stream_language_file_counts(spark, data_dir, str(tmp_path)), expected
    )
    report_lines = [
        line
        for report in tmp_path.glob("*/report")
        for line in read_report_lines(report)
    ]
    assert sorted(report_lines) == sorted(
        f"{repo}: {count}" for _, repo, count in expected
    )
    quarantine_reader = spark.read.schema("source_path string, status string")
    quarantine_dirs = [str(directory) for directory in tmp_path.glob("*/quarantine")]
    assert_rows(quarantine_reader.json(quarantine_dirs), unreadable(listings))
