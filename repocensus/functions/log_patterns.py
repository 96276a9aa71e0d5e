"""Column expressions for parsing individual analyzer log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from repocensus.functions.entries import WHITESPACE

# The three messages that a rule run logs. They can appear anywhere in a line.
RULE_PREFIX = "[INFO] rule:"
BEGIN_PATTERN = r"\[INFO] rule: (\w*, entrypoints: \d*)"
ISSUES_PATTERN = r"\[INFO] rule: (\w*, issues: \d*)"
DONE_PATTERN = r"\[INFO] rule:.*done"

# Log level tags.
LEVEL_PATTERN = r"\[(TRACE|DEBUG|INFO|WARN|ERROR)]"
ERROR_TAG = "[ERROR]"
NO_LEVEL = "NONE"


def has_rule_prefix(line: Column) -> Column:
    """Check for the rule prefix, a cheap prefilter for begin, issues and done lines."""
    return line.contains(RULE_PREFIX)


def begin_match(line: Column) -> Column:
    """The ``<id>, entrypoints: <digits>`` of a begin line; empty text for any other line."""
    return _extract_if_contains(line, ", entrypoints: ", BEGIN_PATTERN)


def issues_match(line: Column) -> Column:
    """Extract ``<id>, issues: <digits>`` from an issues line; empty for other lines."""
    return _extract_if_contains(line, ", issues: ", ISSUES_PATTERN)


def is_done(line: Column) -> Column:
    """Return whether ``done`` follows the rule prefix, even inside a word. Never null."""
    return F.when(line.contains("done"), line.rlike(DONE_PATTERN)).otherwise(False)


def is_rule_line(line: Column) -> Column:
    """Return whether the line matches the begin, issues or done pattern. Never null."""
    return (begin_match(line) != "") | (issues_match(line) != "") | is_done(line)


def extract_rule_id(match: Column) -> Column:
    """Extract the possibly empty rule id from a begin or issues match; null if nothing matched."""
    return F.when(match != "", F.substring_index(match, ",", 1))


def extract_count_digits(match: Column) -> Column:
    """Extract the digits, possibly none, from a begin or issues match; null if nothing matched."""
    return F.when(match != "", F.substring_index(match, " ", -1))


def parse_count(digits: Column) -> Column:
    """Parse ``digits`` as a count; null if it is empty or overflows a 32-bit integer."""
    return digits.try_cast("int").cast("bigint")


def is_malformed_count(digits: Column) -> Column:
    """Return whether a count is present but cannot be parsed."""
    return digits.isNotNull() & parse_count(digits).isNull()


def log_level(line: Column) -> Column:
    """Return the first log level tag without its brackets, or ``NONE``."""
    level = F.regexp_extract(line, LEVEL_PATTERN, 1)
    return F.when(level != "", level).otherwise(NO_LEVEL)


def is_error(line: Column) -> Column:
    """Return whether the line contains the error tag."""
    return line.contains(ERROR_TAG)


def normalize_message(text: Column) -> Column:
    """Trim ``text`` and replace each number with ``#``, so similar messages compare equal."""
    return F.regexp_replace(F.btrim(text, F.lit(WHITESPACE)), "[0-9]+", "#")


def extract_error_message(line: Column) -> Column:
    """Extract the normalized message after the first error tag; null for non-error lines."""
    start = F.instr(line, ERROR_TAG) + len(ERROR_TAG)
    return F.when(is_error(line), normalize_message(F.substr(line, start)))


def _extract_if_contains(line: Column, keyword: str, pattern: str) -> Column:
    """Apply ``pattern`` only to lines containing ``keyword``, so few lines need two regexes."""
    return F.when(line.contains(keyword), F.regexp_extract(line, pattern, 1)).otherwise(
        ""
    )
