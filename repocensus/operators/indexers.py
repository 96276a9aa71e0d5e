"""The five listing indexes and the transformations used to build them.

Each index filters at the scan and aggregates before its shuffle, so only counts and distinct ids
cross the network, however large a single listing is.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.ranking import add_running_totals
from repocensus.functions.entries import entry, extension, has_suffix
from repocensus.functions.markers import (
    COMPOSER_MARKER,
    JVM_MARKERS,
    MAVEN_MARKER,
    is_marker,
)
from repocensus.scratch import checkpoint_eagerly

# Minimum number of lines for an extension to be reported.
MIN_FORMAT_COUNT = 1000
CSHARP_SUFFIX = ".cs"
PAGE_SIZE = 100


def filter_by_marker(lines: DataFrame, marker: str) -> DataFrame:
    """Keep lines whose entry equals ``marker`` ignoring case, and add the original ``entry``."""
    line = F.col("line")
    return lines.filter(is_marker(line, marker)).withColumn("entry", entry(line))


def filter_by_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    """Keep lines whose entry ends in ``suffix`` (case-sensitive), and add that ``entry``."""
    line = F.col("line")
    return lines.filter(has_suffix(line, suffix)).withColumn("entry", entry(line))


def filter_by_min_count(counts: DataFrame, min_count: int) -> DataFrame:
    """Keep rows whose ``file_count`` is at least ``min_count``."""
    return counts.filter(F.col("file_count") >= min_count)


def count_extensions(lines: DataFrame) -> DataFrame:
    """Return ``extension, file_count``: the number of lines per extension, including duplicates."""
    # Lines without an extension form a group with count 0. Filtering first would parse lines twice.
    extensions = lines.select(extension(F.col("line")).alias("extension"))
    counts = extensions.groupBy("extension").agg(
        F.count("extension").alias("file_count")
    )
    return filter_by_min_count(counts, 1)


def find_common_formats(
    lines: DataFrame, min_count: int = MIN_FORMAT_COUNT
) -> DataFrame:
    """Return ``extension, file_count`` for extensions found on at least ``min_count`` lines."""
    return filter_by_min_count(count_extensions(lines), min_count)


def tag_repos(lines: DataFrame, markers: Mapping[str, str] = JVM_MARKERS) -> DataFrame:
    """Return distinct ``tag, repo_id`` for a tag-to-marker map. A repo can have multiple tags."""
    line = F.col("line")
    tags = F.array(
        [F.when(is_marker(line, marker), tag) for tag, marker in markers.items()]
    )
    return (
        lines.filter(is_marker(line, *markers.values()))
        .select(F.explode(F.array_compact(tags)).alias("tag"), "repo_id")
        .distinct()
    )


def find_repos_with_marker(
    lines: DataFrame, marker: str = COMPOSER_MARKER
) -> DataFrame:
    """Return each ``repo_id`` that contains ``marker`` at its top level."""
    return filter_by_marker(lines, marker).select("repo_id").distinct()


def extract_marker_pairs(lines: DataFrame, marker: str = MAVEN_MARKER) -> DataFrame:
    """Return ``entry, repo_id`` for each line matching ``marker``, preserving the original case."""
    return filter_by_marker(lines, marker).select("entry", "repo_id")


def paginate_repos(pairs: DataFrame, key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return ``key, page_no, repo_ids``: each key's distinct repositories, sorted and paginated.

    Rows stay small and processing stays parallel even for a hot key present in every repository.
    """
    distinct_pairs = checkpoint_eagerly(pairs.select(key, "repo_id").distinct())
    return (
        add_running_totals(distinct_pairs, [key], "repo_id", F.lit(1))
        .groupBy(key, F.ceil(F.col("running_weight") / page_size).alias("page_no"))
        .agg(F.sort_array(F.collect_list("repo_id")).alias("repo_ids"))
    )


def aggregate_repo_ids(pairs: DataFrame) -> DataFrame:
    """Return ``entry, repo_ids``: one row per entry with its sorted, distinct repositories.

    Sorting and deduplication run in parallel, and the last step only concatenates the pages.
    The row still grows with the corpus, up to Spark's 2 GB limit. For tens of millions of
    repositories, use :func:`paginate_repos` directly.
    """
    pages = F.sort_array(F.collect_list(F.struct("page_no", "repo_ids")))
    by_entry = paginate_repos(pairs, "entry").groupBy("entry")
    return by_entry.agg(F.flatten(pages["repo_ids"]).alias("repo_ids"))


def marker_index(lines: DataFrame, marker: str = MAVEN_MARKER) -> DataFrame:
    """Return ``entry, repo_ids`` for each case variant of ``marker``."""
    return aggregate_repo_ids(extract_marker_pairs(lines, marker))


def build_paged_marker_index(
    lines: DataFrame, marker: str = MAVEN_MARKER, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``entry, page_no, repo_ids``: the :func:`marker_index` in rows of bounded size."""
    return paginate_repos(extract_marker_pairs(lines, marker), "entry", page_size)


def count_files_with_suffix(
    lines: DataFrame, suffix: str = CSHARP_SUFFIX, *, also_by: Sequence[str] = ()
) -> DataFrame:
    """``source_path, repo_id, file_count``: the entries of each listing that end in ``suffix``."""
    file_count = F.count_if(has_suffix(F.col("line"), suffix)).alias("file_count")
    return lines.groupBy("source_path", "repo_id", *also_by).agg(file_count)


def language_counts(lines: DataFrame, suffix: str = CSHARP_SUFFIX) -> DataFrame:
    """Return ``repo_id, file_count`` per listing with ``suffix`` files. Listings are not merged."""
    return count_files_with_suffix(filter_by_suffix(lines, suffix), suffix).drop(
        "source_path"
    )
