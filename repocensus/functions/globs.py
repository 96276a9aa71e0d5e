"""Glob pattern matching.

``*`` matches any text without a slash, ``?`` one non-slash character and ``**`` any text.
``[a-c]`` and ``[!a-c]`` are character classes, ``{a,b}`` is an alternation, and a backslash escapes
the next character. Matching is case-sensitive, and a leading ``.`` or ``_`` is not special.
"""

import re

from pyspark.sql import Column

_SPECIAL_CHARS = re.compile(r"[*?\[{\\]")
_TOKEN_PATTERN = re.compile(r"\*\*|\\.|\[!?[^\]/]+]|\{[^{}/]*}|.", re.DOTALL)
_WILDCARDS = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}


def matches_glob(path: Column, glob: str) -> Column:
    """Return whether the entire ``path`` matches ``glob``."""
    return path.rlike(rf"\A{to_regex(glob)}\z")


def is_plain(glob: str) -> bool:
    """Return whether ``glob`` is a literal with no special characters."""
    return not _SPECIAL_CHARS.search(glob)


def escape(path: str) -> str:
    """Escape special characters so the resulting glob matches only ``path``."""
    return _SPECIAL_CHARS.sub(r"\\\g<0>", path)


def to_regex(glob: str) -> str:
    """Convert ``glob`` to an unanchored regex that behaves the same in Java and Python."""
    return "".join(_token_to_regex(token) for token in _TOKEN_PATTERN.findall(glob))


def to_folder_regex(glob: str) -> str:
    """Like :func:`to_regex`, but for slash-terminated folders that may contain a match."""
    segment, slash, rest = glob.partition("/")
    if "**" in segment:
        return _WILDCARDS["**"]
    return f"(?:{to_regex(segment)}/{to_folder_regex(rest)})?" if slash else ""


def _token_to_regex(token: str) -> str:
    if token in _WILDCARDS:
        return _WILDCARDS[token]
    if len(token) == 1 or token.startswith("\\"):
        return re.escape(token[-1])
    inner = token[1:-1]
    if token.startswith("{"):
        return f"(?:{'|'.join(map(to_regex, inner.split(',')))})"
    negated = inner.startswith("!") and len(inner) > 1
    char_class = re.escape(inner[1:] if negated else inner).replace(r"\-", "-")
    return f"(?!/)[{'^' if negated else ''}{char_class}]"
