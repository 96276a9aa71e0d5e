"""Detect *markers*: file names, such as ``pom.xml``, that identify a repository's build tool."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from repocensus.functions.entries import any_of, entry

# The build files of Maven, Gradle and Composer.
MAVEN_MARKER = "pom.xml"
GRADLE_MARKER = "build.gradle"
COMPOSER_MARKER = "composer.json"

# Markers keyed by the build tool tag used in reports.
JVM_MARKERS = {"pom": MAVEN_MARKER, "gradle": GRADLE_MARKER}
CORE_MARKERS = {**JVM_MARKERS, "composer": COMPOSER_MARKER}

# Every character that matches a lowercase ASCII letter case-insensitively.
_CASE_FOLD_MAP = {
    **dict(zip(ascii_uppercase, ascii_lowercase)),
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i",
    "\N{LATIN SMALL LETTER DOTLESS I}": "i",
    "\N{LATIN SMALL LETTER LONG S}": "s",
    "\N{KELVIN SIGN}": "k",
}


def fold_case(text: Column) -> Column:
    """Case-fold ``text`` for comparison with ASCII names. ``lower`` misses some Unicode forms."""
    return F.translate(text, "".join(_CASE_FOLD_MAP), "".join(_CASE_FOLD_MAP.values()))


def is_marker(line: Column, *markers: str) -> Column:
    """Return whether the entry equals one of ``markers``, ignoring the case of ASCII letters."""
    folded_markers = [
        marker.translate(str.maketrans(_CASE_FOLD_MAP)) for marker in markers
    ]
    last_chars = {marker[-1:] for marker in folded_markers}
    last_chars |= {
        variant for variant, letter in _CASE_FOLD_MAP.items() if letter in last_chars
    }
    # Prefilter on the last character to skip entry extraction for most lines.
    may_match = any_of(line.endswith(char) for char in sorted(last_chars))
    return may_match & fold_case(entry(line)).isin(folded_markers)
