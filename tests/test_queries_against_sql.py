from concurrent.futures import ThreadPoolExecutor

import pytest

from repocensus.plans.catalog import discover_queries
from repocensus.plans.equivalent_sql import has_sql, load_sql
from tests.support import assert_matches_sql

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, duck):
    """Run the selected comparisons concurrently, since a single small query leaves cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), duck.cursor(), load_sql(name)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(comparisons, duck, name):
    if name == "scan_glob" and not duck.execute(load_sql(name)).fetchall():
        with pytest.raises(FileNotFoundError, match="No file matches"):
            comparisons[name].result()
    else:
        comparisons[name].result()
