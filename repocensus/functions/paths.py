"""Column expressions for parsing slash-separated paths. Paths are never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Return the parent folder with its trailing slash; empty for top-level paths."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def depth(path: Column) -> Column:
    """Return the number of slashes in ``path``."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"), F.lit("")))


def folder_at_depth(path: Column, slashes: Column) -> Column:
    """Return the slash-terminated prefix at depth ``slashes``; empty at depth 0 (the root)."""
    prefix = F.call_function("substring_index", path, F.lit("/"), slashes)
    return F.when(slashes > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def strip_suffix(name: Column, *suffixes: str) -> Column:
    """Remove the first matching suffix in ``suffixes`` from ``name``, at most once."""
    stripped_names = [
        F.when(name.endswith(suffix), F.left(name, F.length(name) - len(suffix)))
        for suffix in suffixes
    ]
    return F.coalesce(*stripped_names, name)
