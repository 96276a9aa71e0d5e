"""Small synthetic tables of edge cases: ties, nulls, duplicates and unusual strings."""

import bz2
import gzip
import random
import zlib
from datetime import datetime, timedelta

from tests.plain import zip_of
from tests.support import as_bytes

# The first timestamp falls in a daylight saving gap of the test session's time zone.
TIMES = [
    datetime(2025, 3, 9, 2, 10),
    datetime(2025, 3, 31, 23, 59, 59),
    datetime(2025, 5, 1),
    None,
]
REPOS = [".github", "_x", "a:b", "a b+c%20d", "ü", "库", "\U0001f600", "～", "x.log"]
REPOS += [f"repo{number}" for number in range(30)]
FOLDERS = [
    "",
    "",
    "",
    "",
    "src/",
    "src/a/",
    "src/a/b/",
    "src/ab/",
    "./",
    "/",
    "a//",
    "v1.2/",
    "é/",
]
NAMES = [
    *[
        "pom.xml",
        "POM.XML",
        "my pom.xml",
        "pom.xml ",
        "pomxxml",
        "build.gradle",
        "buıld.gradle",
    ],
    *[
        "BUİLD.gradle",
        "build.gradle.\N{KELVIN SIGN}ts",
        "compoſer.json",
        "Makefile",
        "Makeﬁle",
    ],
    *[
        "A.cs",
        "B.cs",
        "C.CS",
        ".cs",
        "a.js",
        "a.min.js",
        "A.java",
        "B.java",
        "x.c++",
        "Rakefile",
    ],
    *[".gitignore", "notes.", "..", "README", "a\N{NO-BREAK SPACE}b.js", ""],
]
PREFIXES = ["", "1 ", "100644 blob 1f\t", "a.b\x0b", "\f", "x\r", "x\n"]
RULES = ["R1", "R1", "R2", "R3", "r1", "", "abandoned", "Unlisted"]
NOISE_LINES = [
    *[
        None,
        "",
        "  ",
        "[WARN] slow [INFO]",
        "[DEBUG] walked 7 nodes",
        "\tat a.B.c(B.java:12)",
    ],
    *["[ERROR] unit 12 failed ", "x [ERROR]", "[ERROR] [ERROR] 1 of 23\x0b"],
    "[ERROR] rule: R1 done",
    "[INFO] rule: a:b, entrypoints: 1",
    *["[INFO] rule: R1\N{LINE SEPARATOR}done", "[INFO] rule: R1 DONE"],
    *[
        "[INFO] rule: R2, issues: 3, done [ERROR] late",
        "[ERROR] x [INFO] rule: R3, entrypoints: 2",
    ],
    "[INFO] rule: R1, issues: 4 [INFO] rule: R2, entrypoints: 5",
]


def listing(rng: random.Random) -> list:
    lines = [
        rng.choice(PREFIXES) + rng.choice(FOLDERS) + rng.choice(NAMES)
        for _ in range(rng.choice([0, 1, 4, 15, 60]))
    ]
    return lines + rng.choices([None, "", " \t", *lines], k=2)


def log(rng: random.Random, counts: list) -> list:
    lines = [rng.choice(NOISE_LINES)]
    for _ in range(rng.choice([0, 2, 6, 14])):
        rule = rng.choice(RULES)
        block = [
            f"[INFO] rule: {rule}, entrypoints: {rng.choice(counts)}",
            rng.choice(NOISE_LINES),
            f"12:00 [INFO] rule: {rule}, issues: {rng.choice(counts)}",
            f"[INFO] rule: {rule} done",
        ]
        lines += [line for line in block if rng.random() > 0.12]
    return lines


def landed(rng: random.Random, path: str, lines: list) -> tuple:
    suffix, compress = rng.choice(
        [("", bytes)] * 3
        + [(".gz", gzip.compress), (".bz2", bz2.compress)]
        + [(".deflate", zlib.compress), (".zip", zip_of)]
    )
    content = compress(as_bytes([line for line in lines if line is not None]))
    content = rng.choice([content] * 7 + [content[:-5], b"", None])
    return path + suffix, rng.choice(TIMES), content


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    counts = [0, 0, 1, 3, "007", 40, 2147483647]
    rows_by_table = {
        name: []
        for name in ["listing_lines", "log_lines", "listing_files", "log_files"]
    }
    for repo in REPOS:
        lines = listing(rng)
        for crawl in range(rng.choice([0, 1, 1, 2, 5])):
            lines, timestamp = rng.choice([lines, listing(rng)]), rng.choice(TIMES)
            rows_by_table["listing_lines"] += [
                (
                    f"listings/{crawl}/{repo}",
                    repo,
                    line,
                    rng.choice([timestamp] * 5 + [None]),
                )
                for line in lines
            ]
        for analysis in range(rng.choice([0, 1, 2, 5])):
            project, timestamp = repo + rng.choice(
                [".log", ".log", ".log", ""]
            ), rng.choice(TIMES)
            line_order = rng.choice([1, 1, -30, 10**12])
            for line in log(rng, counts):
                line_order += rng.choice([1, 1, 1, 4])
                timestamp = timestamp and timestamp + timedelta(
                    microseconds=rng.choice([-900, 0, 700, 6e8])
                )
                logged_at = rng.choice([timestamp] * 5 + [None])
                row = (
                    f"logs/{analysis}/{project}",
                    project,
                    line_order,
                    line,
                    logged_at,
                )
                rows_by_table["log_lines"] += [
                    (*row, rng.choice(TIMES[:3]))
                ] * rng.choice([1, 1, 1, 2, 3])
        folders = ["2025-07/b1", "2025-07/b2/retry", "2025-07/b10"]
        for folder in rng.sample(folders, rng.randrange(3)):
            log_lines = log(rng, counts * 6 + ["", "-1", "٣", 2147483648, "0" * 20])
            rows_by_table["log_files"].append(
                landed(rng, f"landing/logs/{folder}/{repo}.log", log_lines)
            )
            path = f"landing/listings/{folder}/{repo}"
            rows_by_table["listing_files"].append(landed(rng, path, listing(rng)))
    rows_by_table["listing_lines"] += [
        ("listings/0/hot", "hot", "x a.high", TIMES[0])
    ] * 1000
    rows_by_table["listing_lines"] += [
        ("listings/0/hot", "hot", "x a.low", TIMES[0])
    ] * 999
    rows_by_table["listing_files"].append(
        ("listings/0/hot", TIMES[0], as_bytes(["x a.new"] * 1000))
    )
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return {
        **rows_by_table,
        "rule_history": [
            (
                f"{rng.choice(REPOS)}.log",
                rng.choice([*RULES, "Old"]),
                *rng.choices([0, 3, 40], k=2),
            )
            for _ in range(150)
        ],
        "build_markers": [
            *[
                ("pom.xml", "pom"),
                ("build.gradle", "gradle"),
                ("build.gradle.kts", "gradle"),
            ],
            *[("Makefile", "make"), ("makefile", "make"), ("MAKEFILE", "gnu make/4")],
            ("go.mod", "go"),
        ],
        "language_suffixes": [
            *[
                (".cs", "csharp"),
                (".js", "javascript"),
                (".min.js", "minified"),
                (".java", "java"),
            ],
            *[(".c++", "cpp"), ("Rakefile", "ruby"), (" README", "never")],
        ],
        "rule_catalog": [
            ("R1", "java", "leak", "high", True),
            ("R2", "java", "leak", None, False),
            ("R3", "csharp", "unknown", "low", True),
            ("Silent", "csharp", "leak", "low", True),
        ],
    }
