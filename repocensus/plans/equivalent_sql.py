"""Reference implementations of the named queries in plain DuckDB SQL.

The statements favor clarity and correctness over speed, and the tests compare each query with its
reference SQL. Each input table must be registered as a view of the same name.
"""

from importlib import resources
from importlib.resources.abc import Traversable

_SQL_FOLDER = resources.files(__package__) / "sql"

# Queries that compute the same result as another query and share its reference SQL.
_QUERY_ALIASES = {
    "filter_min_count": "file_format_counts",
    "stream_file_format_counts": "file_format_counts",
    "group_repos_by_marker": "marker_index_pages",
    "sink_text_by_tag": "repos_by_build_tool",
    "stream_rule_runs": "rule_runs_resume",
}


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return _get_sql_file(name).is_file()


def load_sql(name: str) -> str:
    """Load the reference SQL for the query ``name``, including the shared CTEs."""
    return with_shared_ctes(_get_sql_file(name).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` with the CTEs from ``shared_terms.sql``, such as ``entries`` and ``runs``."""
    ctes = (_SQL_FOLDER / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def _get_sql_file(name: str) -> Traversable:
    return _SQL_FOLDER / f"{_QUERY_ALIASES.get(name, name)}.sql"
