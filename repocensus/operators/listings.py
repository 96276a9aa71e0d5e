"""Parse listing entries, audit their data quality and diff them between crawls."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.functions.entries import WHITESPACE, entry, extension, has_entry
from repocensus.operators.versions import (
    unpivot_pairs,
    pair_consecutive_files,
    get_listing_times,
)
from repocensus.scratch import checkpoint_eagerly, staged

LINES_PER_TASK = 500_000


def parse_entries(lines: DataFrame) -> DataFrame:
    """``source_path, repo_id, entry, extension`` for every line that is not null."""
    line = F.col("line")
    return lines.filter(line.isNotNull()).select(
        "source_path",
        "repo_id",
        entry(line).alias("entry"),
        extension(line).alias("extension"),
    )


def repo_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct ``repo_id`` values, regardless of line content."""
    return lines.select("repo_id").distinct()


def min_repo_count(total_repos: int, min_repos: int, min_percent: float) -> int:
    """Return the smallest repository count that meets both the absolute and relative thresholds."""
    return max(min_repos, math.ceil(total_repos * min_percent / 100))


def get_distinct_entries(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct non-empty ``entry`` values for each combination of ``keys``."""
    line = F.col("line")
    return (
        lines.filter(has_entry(line))
        .select(*keys, entry(line).alias("entry"))
        .distinct()
    )


def get_repo_files(lines: DataFrame) -> DataFrame:
    """Return each repository's files as ``repo_id, entry``, deduplicated across its listings."""
    return get_distinct_entries(lines, "repo_id")


def audit_listings(lines: DataFrame) -> DataFrame:
    """Count the lines in each listing that the indexes drop, misparse or double-count."""
    line, entry_col = F.col("line"), F.col("entry")
    is_blank = ~has_entry(line) & (F.btrim(line, F.lit(WHITESPACE)) == "")
    entry_counts = lines.groupBy("source_path", entry(line).alias("entry")).agg(
        F.count("*").alias("lines"), F.count_if(is_blank).alias("blank")
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return entry_counts.groupBy("source_path").agg(
        F.sum("lines").alias("line_count"),
        count_lines_if(entry_col.isNull()).alias("null_lines"),
        F.sum("blank").alias("blank_lines"),
        (count_lines_if(entry_col == "") - F.sum("blank")).alias(
            "trailing_space_lines"
        ),
        count_lines_if(extension(entry_col).contains("/")).alias("slash_extensions"),
        (count_lines_if(entry_col != "") - F.count_if(entry_col != "")).alias(
            "repeated_entries"
        ),
    )


def diff_consecutive_listings(lines: DataFrame) -> DataFrame:
    """Return entries ``added`` or ``removed`` between consecutive listings of each repository."""
    return diff_listing_pairs(
        lines, pair_consecutive_files(get_listing_times(lines), "repo_id", "listed_at")
    )


def diff_listing_pairs(
    lines: DataFrame, pairs: DataFrame, *, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Return added and removed entries per ``repo_id, old_path, new_path``, labeled in ``change``.

    Entries are hash-partitioned, with one task for every ``lines_per_task`` lines. The shuffle uses
    a surrogate key for each pair, and the paths are joined back only for changed entries.
    """
    line = F.col("line")
    listing_keys = ["repo_id", "source_path"]
    pair_keys = ["repo_id", "old_path", "new_path"]
    pairs = pairs.select(*pair_keys).distinct()
    pairs = staged(pairs.withColumn("pair", F.monotonically_increasing_id()))
    unpivoted_pairs = staged(
        unpivot_pairs(pairs).select(*listing_keys, "pair", "is_new")
    )
    entries = lines.filter(has_entry(line)).select(
        *listing_keys, entry(line).alias("entry")
    )
    default_parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, math.ceil(lines.count() / lines_per_task))
    changes = (
        spread_join(entries, unpivoted_pairs, listing_keys)
        .select("pair", "entry", "is_new")
        # Entries rarely repeat, so map-side aggregation would buffer a task's entire input.
        .repartition(num_partitions, "pair", "entry")
        .groupBy("pair", "entry")
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .filter(F.col("in_new") != F.col("in_old"))
        .withColumn("change", F.when(F.col("in_new"), "added").otherwise("removed"))
        .drop("in_new", "in_old")
    )
    return spread_join(staged(changes), pairs, ["pair"]).select(
        *pair_keys, "entry", "change"
    )


def fingerprint_listings(lines: DataFrame) -> DataFrame:
    """Return ``repo_id, source_path, listed_at, file_count, fingerprint`` for each listing.

    Listings with the same set of non-empty entries have the same fingerprint. It is an
    order-independent XOR of 128-bit entry hashes, so no listing has to be sorted or collected into
    one partition.
    """
    entry_col = F.col("entry")
    entries = lines.groupBy(
        "repo_id", "source_path", entry(F.col("line")).alias("entry")
    ).agg(F.max("listed_at").alias("listed_at"))
    hash_parts = [
        F.bit_xor(
            F.when(entry_col != "", F.xxhash64(F.lit(seed), entry_col)).otherwise(0)
        ).alias(seed)
        for seed in ("high", "low")
    ]
    return entries.groupBy("repo_id", "source_path").agg(
        F.max("listed_at").alias("listed_at"),
        F.count_if(entry_col != "").alias("file_count"),
        F.struct(*hash_parts).alias("fingerprint"),
    )


def find_duplicate_listings(lines: DataFrame) -> DataFrame:
    """Return listings with the same files as an earlier one, with the first as ``original_path``.

    Duplicates come from mirrors, forks and unchanged repositories. Empty listings are excluded.
    """
    content_keys = ["file_count", "fingerprint"]
    listings = checkpoint_eagerly(
        fingerprint_listings(lines).filter(F.col("file_count") > 0)
    )
    earliest_path = F.min(F.struct("listed_at", "source_path"))["source_path"]
    originals = listings.groupBy(*content_keys).agg(
        earliest_path.alias("original_path")
    )
    return (
        spread_join(listings, originals, content_keys)
        .filter(F.col("source_path") != F.col("original_path"))
        .select("repo_id", "source_path", "original_path", "file_count")
    )
