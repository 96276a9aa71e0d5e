"""Small inputs and hand-computed expected results for the named queries.

Each public function in a submodule is named after a query and returns its :class:`WorkedExample`.
"""

from datetime import datetime

from tests.support import listing_rows, log_rows

JAN, FEB, MAR, APR = (datetime(2025, month, 10) for month in range(1, 5))

MARKERS = [
    ("pom.xml", "pom"),
    ("build.gradle", "gradle"),
    ("build.gradle.kts", "gradle"),
]
SUFFIXES = [
    (".cs", "csharp"),
    (".java", "java"),
    (".js", "js"),
    (".min.js", "minified"),
]


class WorkedExample:
    """A query's input tables and ``expected`` rows. Listings, logs and times are keyed by path."""

    def __init__(self, expected, listings=None, logs=None, times=None, **tables):
        self.expected = expected
        self.tables = {
            "listing_lines": listing_rows(listings or {}, times),
            "log_lines": log_rows(logs or {}, times),
            "build_markers": MARKERS,
            "language_suffixes": SUFFIXES,
            **tables,
        }


def run(rule: str, entry_point_count: int, issue_count: int) -> list[str]:
    """Return the three log lines of a completed rule run."""
    return [
        f"[INFO] rule: {rule}, entrypoints: {entry_point_count}",
        f"[INFO] rule: {rule}, issues: {issue_count}",
        f"[INFO] rule: {rule} done",
    ]


def unfinished(rule: str) -> list[str]:
    """Return the log lines of a run that reported an issue but never completed."""
    return run(rule, 1, 1)[:2]


def files(count: int, suffix: str = "") -> list[str]:
    """Return ``count`` distinct file names ending in ``suffix``."""
    return [f"f{i}{suffix}" for i in range(count)]
