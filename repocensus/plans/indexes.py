"""Queries that build the listing indexes and write them as text reports."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.functions.markers import JVM_MARKERS
from repocensus.operators import indexers
from repocensus.scratch import checkpoint_eagerly, create_scratch_path
from repocensus.sinks import text
from repocensus.sources.tables import read_table


def file_format_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count listing lines per extension and report extensions with at least 1000 lines."""
    counts = indexers.find_common_formats(read_table(spark, data_dir, "listing_lines"))
    return text.write_key_values(counts, output or create_scratch_path(spark))


def repos_by_build_tool(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write separate reports of Maven and Gradle repositories in a single pass."""
    repos = indexers.tag_repos(read_table(spark, data_dir, "listing_lines"))
    return text.write_text_by_tag(
        repos, output or create_scratch_path(spark), JVM_MARKERS
    )


def repos_with_marker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the repositories that contain a Composer build file."""
    repos = checkpoint_eagerly(
        indexers.find_repos_with_marker(read_table(spark, data_dir, "listing_lines"))
    )
    text.write_text(
        repos, text.tagged_path(output or create_scratch_path(spark), "composer")
    )
    return repos


def marker_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index from each variant of the Maven build file name to repositories."""
    index = indexers.marker_index(read_table(spark, data_dir, "listing_lines"))
    return text.write_key_values(index, output or create_scratch_path(spark))


def marker_index_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a paginated Maven marker index for corpora too large for one row per variant."""
    pages = checkpoint_eagerly(
        indexers.build_paged_marker_index(read_table(spark, data_dir, "listing_lines"))
    )
    text.write_text(
        text.format_key_value_lines(pages.drop("page_no")),
        output or create_scratch_path(spark),
    )
    return pages


def language_file_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count C# files per listing, omitting zero counts."""
    counts = indexers.language_counts(read_table(spark, data_dir, "listing_lines"))
    return text.write_key_values(counts, output or create_scratch_path(spark))
