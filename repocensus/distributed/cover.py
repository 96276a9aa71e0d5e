"""Greedy set cover."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.scratch import checkpoint_eagerly

CANDIDATES_PER_PASS = 256


def greedy_set_cover(
    members: DataFrame,
    set_col: str,
    item_col: str,
    *,
    leaders_per_pass: int = CANDIDATES_PER_PASS
) -> DataFrame:
    """Repeatedly pick the set with the most uncovered items, breaking ties by smallest name.

    Returns ``pick_no``, ``set_col``, ``gain`` and the cumulative item count ``covered``. Scales to
    any number of sets, but assumes a modest number of distinct items.

    One Spark pass per pick would be slow, so each pass ranks all sets and collects only the top
    candidates. Marginal gains never increase, so picks among the candidates match the exact greedy
    order as long as they outrank the best excluded set. The next pass then reranks the sets.
    """
    remaining_df = members.groupBy(F.col(set_col).alias("name")).agg(
        F.collect_set(item_col).alias("items")
    )
    covered: set[str] = set()
    picks = []
    while True:
        uncovered = F.array_except(
            "items", F.lit(sorted(covered)).cast("array<string>")
        )
        # Deduplicate sets with the same uncovered items: only the first by name can be picked.
        remaining_df = checkpoint_eagerly(
            remaining_df.groupBy(F.sort_array(uncovered).alias("items"))
            .agg(F.min("name").alias("name"))
            .filter(F.size("items") > 0)
        )
        top_rows = remaining_df.orderBy(F.size("items").desc(), "name").take(
            leaders_per_pass + 1
        )
        candidates = {row.name: set(row.items) for row in top_rows[:leaders_per_pass]}
        excluded_ranks = [
            (-len(row.items), row.name) for row in top_rows[leaders_per_pass:]
        ]
        for name, newly_covered in _iter_greedy_picks(
            candidates, min(excluded_ranks, default=(0, ""))
        ):
            covered |= newly_covered
            picks.append((len(picks) + 1, name, len(newly_covered), len(covered)))
        if not excluded_ranks:
            break

    schema = pa.schema(
        {"pick_no": "int64", set_col: "string", "gain": "int64", "covered": "int64"}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pick)) for pick in picks], schema
    )
    return members.sparkSession.createDataFrame(table)


def _iter_greedy_picks(
    candidates: dict[str, set[str]], cutoff_rank: tuple[int, str]
) -> Iterator[tuple[str, set[str]]]:
    while candidates:
        best_rank = min((-len(items), name) for name, items in candidates.items())
        if best_rank >= cutoff_rank:
            return
        newly_covered = candidates.pop(best_rank[1])
        yield best_rank[1], newly_covered
        for items in candidates.values():
            items -= newly_covered
