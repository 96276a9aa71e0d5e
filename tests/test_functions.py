from datetime import datetime
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from repocensus.functions import entries, globs, log_patterns, paths, times
from repocensus.functions.markers import is_marker
from tests import plain
from tests.support import assert_rows, create_dataframe


def evaluate(spark, column_fn, values: list) -> list:
    df = create_dataframe(spark, "text string", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_parses_entries_and_extensions(spark):
    cases = {
        "x pom.xml": ("pom.xml", "xml"),
        "x\tPOM.XML": ("POM.XML", "XML"),
        "x pom.xml ": ("", None),
        "": ("", None),
        None: (None, None),
        "x my pom.xml": ("pom.xml", "xml"),
        "LICENSE": ("LICENSE", None),
        "x .gitignore": (".gitignore", None),
        "x docs/.gitignore": ("docs/.gitignore", "gitignore"),
        "x .eslintrc.json": (".eslintrc.json", "json"),
        "x a.tar.gz": ("a.tar.gz", "gz"),
        "x notes.": ("notes.", ""),
        "x ..": ("..", ""),
        "x v1.2/Makefile": ("v1.2/Makefile", "2/Makefile"),
        "x\x0bpom.xml": ("pom.xml", "xml"),
        "x\xa0pom.xml": ("x\xa0pom.xml", "xml"),
    }
    parsed = evaluate(
        spark, lambda x: F.struct(entries.entry(x), entries.extension(x)), [*cases]
    )
    assert dict(zip(cases, map(tuple, parsed))) == cases


def test_line_functions_match_python_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(6) for chars in product("a./ \fé", repeat=size)
    ]
    line = F.col("line")
    actual_df = create_dataframe(
        spark, "line string", [(text,) for text in lines]
    ).select(
        line,
        entries.entry(line),
        entries.extension(line),
        entries.has_entry(line),
        entries.file_name(line),
        entries.is_top_level(line),
        entries.has_suffix(line, ".a"),
        entries.has_suffix(line, " a"),
    )
    expected = [
        (text, entry, plain.extension(text), entry != "", entry.rpartition("/")[2])
        + ("/" not in entry, entry.endswith(".a"), False)
        for text, entry in zip(lines, map(plain.entry, lines))
    ]
    assert_rows(actual_df, expected)


def test_markers_match_whole_entries_case_insensitively(spark):
    markers = ["pom.xml", "build.gradle.kts", "Makefile"]
    matching = [
        "pom.xml",
        "1 my POM.Xml",
        "buıld.gradle.ktſ",
        "BUİLD.GRADLE.\N{KELVIN SIGN}TS",
    ]
    non_matching = [
        "a/pom.xml",
        "pom.xml ",
        "pomxxml",
        "apom.xml",
        "pom.xml\n",
        "Makeﬁle",
        "",
    ]
    actual = evaluate(
        spark, lambda line: is_marker(line, *markers), matching + non_matching
    )
    assert actual == [True] * len(matching) + [False] * len(non_matching)


def test_path_functions_do_not_normalize_paths(spark):
    assert evaluate(spark, paths.folder, ["a", "é/b", "/", "a//b"]) == [
        "",
        "é/",
        "/",
        "a//",
    ]
    assert evaluate(spark, paths.depth, ["", "é/b/c", "/a//"]) == [0, 2, 3]
    for depth, expected in enumerate(
        [["", ""], ["é/", "/"], ["é/b/", "/a/"], ["é/b/c/", "/a//"]]
    ):
        get_prefix = partial(paths.folder_at_depth, slashes=F.lit(depth))
        assert evaluate(spark, get_prefix, ["é/b/c/d", "/a//"]) == expected
    names = ["a.gz.zip", "a.zip.zip", "a.gzip", ".gz"]
    stripped = evaluate(
        spark, lambda name: paths.strip_suffix(name, ".gz", ".zip"), names
    )
    assert stripped == ["a.gz", "a.zip", "a.gzip", ""]


@pytest.mark.parametrize(
    ("glob", "matching", "others"),
    [
        (
            "a/b?/*",
            ["a/b1/.x", "a/b\U0001f600/_y", "a/b2/x\ny"],
            ["a/b1/c/x", "a/b/x", "A/b1/x"],
        ),
        ("a/**.gz", ["a/x.gz", "a/b/c/x.gz"], ["a/xxgz", "a/x.gz\n"]),
        ("[a-c][!x]", ["ay", "c-"], ["ax", "dy", "a/"]),
        ("{a,b*}.log", ["a.log", "bcd.log"], ["ab.log"]),
        ("a+(b)|é [", ["a+(b)|é ["], ["aab"]),
        (globs.escape("[a]{b}*?\\"), ["[a]{b}*?\\"], ["abxy\\"]),
    ],
)
def test_globs(spark, glob, matching, others):
    actual = evaluate(
        spark, lambda path: globs.matches_glob(path, glob), matching + others
    )
    assert actual == [True] * len(matching) + [False] * len(others)


def test_counts_must_fit_in_32_bits(spark):
    digits = ["007", "2147483647", "0" * 40 + "1", "2147483648", "9" * 40, ""]
    assert evaluate(spark, log_patterns.parse_count, digits) == [
        7,
        2147483647,
        1,
        None,
        None,
        None,
    ]


def test_is_done_does_not_match_across_line_terminators(spark):
    terminators = "\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    lines = [
        f"[INFO] rule: a{separator}done" for separator in [*terminators, "ban", "\f"]
    ]
    assert evaluate(spark, log_patterns.is_done, lines) == [False] * 5 + [True] * 2


def test_time_arithmetic_ignores_session_time_zone(spark):
    start = datetime(2025, 3, 9, 1, 59, 59, 999_000)
    dst_gap = datetime(2025, 3, 9, 2, 30, 0, 900)
    rows = [
        (start, dst_gap),
        (dst_gap, dst_gap.replace(microsecond=899)),
        (None, dst_gap),
    ]
    actual_df = create_dataframe(
        spark, "a timestamp_ntz, b timestamp_ntz", rows
    ).select(times.elapsed_millis(F.col("a"), F.col("b")), times.hour_start(F.col("b")))
    hour = datetime(2025, 3, 9, 2)
    assert_rows(actual_df, [(1_800_001, hour), (None, hour), (None, hour)])
