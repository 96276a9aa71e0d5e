"""Detect repository languages using a ``suffix, language_name`` lookup table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repocensus.distributed.ranking import (
    weighted_quantile,
    add_running_totals,
    top_n_per_group,
)
from repocensus.functions.entries import entry, has_suffix
from repocensus.operators.build_tools import get_repo_tags, get_repo_tags_with_default
from repocensus.operators.listings import get_distinct_entries
from repocensus.scratch import checkpoint_eagerly

NO_LANGUAGE = "none"
MAX_INLINE_SUFFIXES = 200


def with_language(
    lines: DataFrame, suffixes: DataFrame, *, max_inline: int = MAX_INLINE_SUFFIXES
) -> DataFrame:
    """Add the ``language_name`` of the entry's longest matching suffix, or null if none matches.

    Up to ``max_inline`` suffixes are inlined into one CASE expression. A larger table is joined
    instead, once per suffix length.
    """
    line = F.col("line")
    suffix_rows = suffixes.select("suffix", "language_name").take(max_inline + 1)
    if len(suffix_rows) <= max_inline:
        language = F.when(F.lit(False), "")
        for suffix, name in sorted(suffix_rows, key=lambda row: -len(row.suffix)):
            language = language.when(has_suffix(line, suffix), name)
        return lines.withColumn("language_name", language)

    lengths = suffixes.select(F.sort_array(F.collect_set(F.length("suffix")))).first()[
        0
    ]
    labelled = lines.withColumn("language_name", F.lit(None).cast("string"))
    for length in lengths:
        lookup = suffixes.filter(F.length("suffix") == length).select(
            "suffix", "language_name"
        )
        labelled = (
            labelled.withColumn("_ending", F.right(entry(line), F.lit(length)))
            .join(lookup.toDF("_ending", "_longer"), "_ending", "left")
            .withColumn("language_name", F.coalesce("_longer", "language_name"))
            .drop("_ending", "_longer")
        )
    return labelled


def count_files_per_language(
    lines: DataFrame, suffixes: DataFrame, *, keep_others: bool = False
) -> DataFrame:
    """Return ``repo_id, language_name, file_count`` for each repository and language.

    With ``keep_others``, unmatched files are counted under a null language.
    """
    labelled = with_language(lines, suffixes)
    if not keep_others:
        labelled = labelled.filter(F.col("language_name").isNotNull())
    files = get_distinct_entries(labelled, "repo_id", "language_name")
    return files.groupBy("repo_id", "language_name").agg(
        F.count("*").alias("file_count")
    )


def build_language_profiles(lines: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return :func:`count_files_per_language` with each language's ``share`` and ``is_primary``."""
    repo_window = Window.partitionBy("repo_id")
    return count_files_per_language(lines, suffixes).withColumns(
        {
            "share": F.col("file_count") / F.sum("file_count").over(repo_window),
            "is_primary": _primary_language_sort_key()
            == F.min(_primary_language_sort_key()).over(repo_window),
        }
    )


def get_primary_languages(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_files_per_language` to each repo's primary language and file total."""
    primary = F.min(
        F.when(F.col("language_name").isNotNull(), _primary_language_sort_key())
    )
    return counts.groupBy("repo_id").agg(
        primary["language_name"].alias("language_name"),
        F.sum("file_count").alias("file_count"),
    )


def find_largest_buildable_repos(
    lines: DataFrame, suffixes: DataFrame, markers: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top ``count`` repositories with a build tool, by file count in each language."""
    counts = count_files_per_language(lines, suffixes)
    buildable = counts.join(get_repo_tags(lines, markers), "repo_id", "semi")
    top_repos = top_n_per_group(
        buildable, "language_name", [F.desc("file_count"), F.asc("repo_id")], count
    )
    return top_repos.select("language_name", "place", "repo_id", "file_count")


def summarize_sizes_by_tool_and_language(
    lines: DataFrame, suffixes: DataFrame, markers: DataFrame
) -> DataFrame:
    """Compute repository counts and exact file count quantiles per tag and primary language."""
    repos = get_primary_languages(
        count_files_per_language(lines, suffixes, keep_others=True)
    )
    group_cols = ["tag", "language_name"]
    histogram = checkpoint_eagerly(
        get_repo_tags_with_default(lines, markers)
        .join(repos, "repo_id", "left")
        .fillna({"language_name": NO_LANGUAGE, "file_count": 0})
        .groupBy(*group_cols, "file_count")
        .agg(F.count("*").alias("repos"))
    )
    return (
        add_running_totals(histogram, group_cols, "file_count", F.col("repos"))
        .groupBy(*group_cols)
        .agg(
            F.sum("repos").alias("repo_count"),
            F.sum(F.col("repos") * F.col("file_count")).alias("total_files"),
            weighted_quantile("file_count", 50).alias("p50_files"),
            weighted_quantile("file_count", 90).alias("p90_files"),
        )
    )


def _primary_language_sort_key() -> Column:
    """Return a key that sorts the primary language first: file count descending, then name."""
    return F.struct((-F.col("file_count")).alias("fewest"), "language_name")
