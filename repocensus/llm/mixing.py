"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pattern. A minimum-cost flow decides how many tokens
each pattern contributes to each of its sources. A pattern's documents are then logically ordered on
a ring by a seeded sample key (``draw``), and each source is assigned the next contiguous range.

Only the sample keys at the range boundaries need to be computed. The documents themselves are
neither sorted nor shuffled, so the cost per row is independent of source size.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repocensus.llm.columns import wrap_in_struct
from repocensus.llm.flow import (
    SourcePattern,
    Source,
    allocate_capped_shares,
    route_tokens,
)
from repocensus.scratch import staged

Weights = Mapping[Source, float]

# The flow is solved on the driver and its result is broadcast, so its size is checked first.
MAX_PATTERNS = 200_000
# Maximum number of rows one task sorts to find a range boundary. Does not affect results.
SORTED_ROWS = 100_000

_SAMPLE_KEY_BITS = 62
_BUCKET_BITS = 10
_SEARCH_SCHEMA = (
    "pattern array<string>, position bigint, start bigint, wider_lane bigint"
)
_SAMPLE_RANGES_SCHEMA = (
    "pattern array<string>, "
    "stretches array<struct<source string, laps bigint, from_draw bigint, to_draw bigint>>"
)


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``sources`` has one row per source, with ``source, weight, source_size, target`` and the number
    of tokens ``routed`` to it. This falls short of the target only when sources compete for shared
    documents.
    """

    sources: DataFrame
    _chosen: DataFrame

    def choices(self) -> DataFrame:
        """Return ``doc_id, sources, size, copies`` per row, with copies by source in ``shares``."""
        sources = F.col("pattern").alias("sources")
        return self._chosen.select("row.doc_id", sources, "size", "copies", "shares")

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, as many times as it was sampled."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._chosen.select("row", copies).select("row.*")


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    sources: Column,
    size: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample rows so that ``budget`` tokens are split between the sources by weight.

    ``sources`` is the array of a row's sources and ``size`` is its token count. ``weights`` is a
    mapping, or a function that builds one from the distinct sources, sorted by code point with null
    last. The budget defaults to the corpus size. No row is sampled more than ``max_epochs`` times,
    so each target is capped at that multiple of its source's size and the excess is redistributed
    to the other sources. Each range boundary is accurate to within half a document.

    A null source is treated as a regular value. Rows are never sampled if their size is null or not
    positive, or if none of their sources has a weight. Sampling is deterministic given the rows and
    ``seed``; rows with the same ``doc_id``, size and sources are sampled equally often. Other
    columns may have any name. Empty input produces an empty mix, and more than ``MAX_PATTERNS``
    patterns raise a ``ValueError``.
    """
    membership = F.coalesce(
        sources.cast("array<string>"), F.array().cast("array<string>")
    )
    rows = wrap_in_struct(
        documents,
        pattern=F.sort_array(F.array_distinct(membership)),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    row_hash = F.xxhash64(F.lit(seed), "row.doc_id", "size")
    rows = rows.withColumn(
        "draw", F.shiftrightunsigned(row_hash, 64 - _SAMPLE_KEY_BITS)
    )
    draws = staged(rows.drop("row"))

    pattern_sizes = _collect_pattern_sizes(draws)
    source_sizes = _sum_by_source(
        {pattern: dict.fromkeys(pattern, n) for pattern, n in pattern_sizes.items()}
    )
    source_names = sorted(source_sizes, key=_nulls_last)
    requested_weights = weights(source_names) if callable(weights) else weights
    source_weights = {
        name: float(requested_weights.get(name, 0)) for name in source_names
    }
    caps = {name: max_epochs * source_sizes[name] for name in source_names}
    targets = allocate_capped_shares(
        sum(pattern_sizes.values()) if budget is None else budget, source_weights, caps
    )
    flows = route_tokens(
        pattern_sizes, {name: round(targets[name]) for name in source_names}, max_epochs
    )

    spark = documents.sparkSession
    routed_tokens = _sum_by_source(flows)
    summary = _create_local_df(
        spark,
        [
            (s, source_weights[s], source_sizes[s], targets[s], routed_tokens[s])
            for s in source_names
        ],
        "source string, weight double, source_size bigint, target double, routed bigint",
    )
    sample_ranges = _create_local_df(
        spark,
        _compute_sample_ranges(draws, pattern_sizes, flows),
        _SAMPLE_RANGES_SCHEMA,
    )
    return MixResult(
        summary, _with_copies(rows.join(F.broadcast(sample_ranges), "pattern", "left"))
    )


def _create_local_df(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """Embed ``rows`` in the query plan via Arrow. Passing a list would start Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _nulls_last(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _sum_by_source(
    tokens_by_pattern: Mapping[SourcePattern, Mapping[Source, int]],
) -> Counter:
    totals = Counter()
    for tokens_by_source in tokens_by_pattern.values():
        totals.update(tokens_by_source)
    return totals


def _collect_pattern_sizes(draws: DataFrame) -> dict[SourcePattern, int]:
    totals = draws.groupBy("pattern").agg(F.sum("size")).take(MAX_PATTERNS + 1)
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"More than {MAX_PATTERNS} combinations of sources; group the sources"
        )
    totals.sort(key=lambda row: [_nulls_last(source) for source in row.pattern])
    return {tuple(pattern): size for pattern, size in totals}


def _compute_sample_ranges(
    draws: DataFrame,
    pattern_sizes: Mapping[SourcePattern, int],
    flows: Mapping[SourcePattern, Mapping[Source, int]],
) -> list[tuple]:
    """Return the sample range per pattern and source: its wraparound count, start key and end key."""
    boundaries = {
        pattern: [
            divmod(end, pattern_sizes[pattern])
            for end in accumulate(flow.values(), initial=0)
        ]
        for pattern, flow in flows.items()
        if flow
    }
    split_points = {
        (pattern, position)
        for pattern in boundaries
        for _, position in boundaries[pattern]
        if position
    }
    thresholds = _find_sample_thresholds(draws, split_points)
    sample_ranges = []
    for pattern in boundaries:
        key_bounds = [
            (epoch, thresholds.get((pattern, position), 0))
            for epoch, position in boundaries[pattern]
        ]
        source_bounds = zip(flows[pattern], key_bounds, key_bounds[1:])
        pattern_ranges = [
            (source, end[0] - start[0], start[1], end[1])
            for source, start, end in source_bounds
        ]
        sample_ranges.append((list(pattern), pattern_ranges))
    return sample_ranges


def _find_sample_thresholds(
    draws: DataFrame, split_points: set[tuple[SourcePattern, int]]
) -> dict[tuple[SourcePattern, int], int]:
    """Find the sample key below which a pattern's cumulative size is closest to each split point.

    Sample keys are uniform, so their leading bits partition a pattern into even buckets (``lane``).
    Bucket totals identify the one that contains a position. That bucket is subdivided until it has
    at most ``SORTED_ROWS`` rows, and only those are sorted. Each extra pass scales to a thousand
    times as many documents.
    """
    searches = [(list(pattern), position, 0, 0) for pattern, position in split_points]
    buckets, bits, max_bucket_rows = [], _SAMPLE_KEY_BITS, inf
    while searches and bits:
        finer_bits = max(bits - _BUCKET_BITS, 0) if max_bucket_rows > SORTED_ROWS else 0
        buckets = _lanes_of_positions(draws, searches, bits, finer_bits).collect()
        searches = [
            (bucket.pattern, bucket.position, bucket.start, bucket.lane)
            for bucket in buckets
        ]
        bits = finer_bits
        max_bucket_rows = max(bucket.rows for bucket in buckets)
    return {
        (tuple(pattern), position): sample_key + (2 * (position - start) >= size)
        for pattern, position, start, sample_key, size, _ in buckets
    }


def _lanes_of_positions(
    draws: DataFrame, searches: list[tuple], bits: int, finer_bits: int
) -> DataFrame:
    """Return one row per search: the bucket, ``finer_bits`` wide, that contains its position."""
    searches_df = _create_local_df(draws.sparkSession, searches, _SEARCH_SCHEMA)
    size = F.col("size")
    offset = F.col("position") - F.col("start")
    bucket_window = Window.partitionBy("pattern", "position").orderBy("lane")
    return (
        draws.withColumn("wider_lane", F.shiftright("draw", bits))
        .join(F.broadcast(searches_df), ["pattern", "wider_lane"], "semi")
        .groupBy(
            "pattern", "wider_lane", F.shiftright("draw", finer_bits).alias("lane")
        )
        .agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
        .join(F.broadcast(searches_df), ["pattern", "wider_lane"])
        .withColumn("start", F.col("start") + F.sum(size).over(bucket_window) - size)
        .where((offset >= 0) & (offset < size))
        .select("pattern", "position", "start", "lane", "size", "rows")
    )


def _with_copies(rows: DataFrame) -> DataFrame:
    def count_source_copies(sample_range: Column) -> Column:
        before_end = (F.col("draw") < sample_range["to_draw"]).cast("bigint")
        before_start = (F.col("draw") < sample_range["from_draw"]).cast("bigint")
        copies = F.when(
            F.col("size") > 0, sample_range["laps"] + before_end - before_start
        )
        return F.struct(sample_range["source"].alias("source"), copies.alias("copies"))

    shares = F.filter(
        F.transform("stretches", count_source_copies), lambda share: share["copies"] > 0
    )
    total_copies = F.aggregate(
        "shares.copies", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return rows.withColumn("shares", F.coalesce(shares, F.array())).withColumn(
        "copies", total_copies
    )
