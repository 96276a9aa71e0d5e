"""Column expressions for parsing file listing lines.

A line consists of arbitrary text, whitespace and a path; that last field is its *entry*. An entry
is itself a valid line, so every function here accepts either. They parse from the end of the line
and inspect as few bytes as possible, because they run on every row of the largest table.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from repocensus.functions.paths import base_name

# Field delimiters: ASCII whitespace only.
WHITESPACE = "\t\n\x0b\f\r "


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def entry(line: Column) -> Column:
    """Return the last field, or an empty string if the line is blank or ends in whitespace."""
    for separator in WHITESPACE:
        line = F.substring_index(line, separator, -1)
    return line


def has_entry(line: Column) -> Column:
    """Return whether the entry is non-empty."""
    return _is_field_byte(line, F.lit(-1))


def extension(line: Column) -> Column:
    """Return the text after the entry's last dot, or null if there is none or it starts the entry.

    Slashes are not special, so ``v1.2/Makefile`` yields ``2/Makefile``. ``notes.`` yields an empty
    string.
    """
    suffix = F.substring_index(line, ".", -1)
    dot_is_in_entry = ~any_of(suffix.contains(separator) for separator in WHITESPACE)
    dot_follows_text = _is_field_byte(line, -2 - F.octet_length(suffix))
    return F.when(dot_follows_text & dot_is_in_entry, suffix)


def file_name(line: Column) -> Column:
    """Return the text after the entry's last slash."""
    return entry(base_name(line))


def is_top_level(line: Column) -> Column:
    """Return whether the entry contains no slash."""
    return ~line.endswith(F.concat(F.lit("/"), file_name(line)))


def has_suffix(line: Column, suffix: str) -> Column:
    """Return whether the entry ends with ``suffix`` (case-sensitive)."""
    if set(suffix) & set(WHITESPACE):
        return F.lit(False)
    return line.endswith(suffix)


def _is_field_byte(line: Column, position: Column) -> Column:
    """Return whether the byte at a negative ``position`` exists and is not whitespace."""
    byte = F.substring(line.cast("binary"), position, 1)
    return ~F.contains(F.lit(WHITESPACE.encode()), byte)
