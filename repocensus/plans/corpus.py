"""Queries about repository build tools, languages, directories and changes."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.jobs.name_index import write_name_index
from repocensus.operators import (
    build_tools,
    extensions,
    file_names,
    languages,
    listings,
    trees,
)
from repocensus.scratch import create_scratch_path
from repocensus.sinks.tables import write_table
from repocensus.sources.tables import read_table, read_tables


def listing_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each listing that the indexes drop, misparse or double-count."""
    return listings.audit_listings(read_table(spark, data_dir, "listing_lines"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files added and removed between consecutive listings of each repository."""
    return listings.diff_consecutive_listings(
        read_table(spark, data_dir, "listing_lines")
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier listings, which inflate line counts."""
    return listings.find_duplicate_listings(
        read_table(spark, data_dir, "listing_lines")
    )


def route_by_marker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route repositories to each matching build tool in the marker table, partitioning by tool."""
    lines, markers = read_tables(spark, data_dir, "listing_lines", "build_markers")
    routes = build_tools.route_repos(lines, markers)
    return write_table(
        routes, output or create_scratch_path(spark), partition_by=["tag"]
    )


def build_tool_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each repository's build tool history, with a validity period per set of tools."""
    lines, markers = read_tables(spark, data_dir, "listing_lines", "build_markers")
    return write_table(
        build_tools.compute_tool_history(lines, markers),
        output or create_scratch_path(spark),
    )


def build_tool_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations from one set of build tools to another, such as Maven to Gradle."""
    lines, markers = read_tables(spark, data_dir, "listing_lines", "build_markers")
    return build_tools.count_tool_migrations(
        build_tools.compute_tool_history(lines, markers)
    )


def build_tool_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories by their exact set of build tools."""
    lines, markers = read_tables(spark, data_dir, "listing_lines", "build_markers")
    return build_tools.count_tool_combinations(lines, markers)


def nested_build_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find build files that appear only in subdirectories and identify the build root."""
    return build_tools.find_nested_build_roots(
        *read_tables(spark, data_dir, "listing_lines", "build_markers")
    )


def build_module_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nested build modules and their sizes so large repositories can be analyzed by module."""
    return trees.compute_module_tree(read_table(spark, data_dir, "listing_lines"))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and C# file counts for every directory in each repository."""
    return trees.compute_folder_totals(read_table(spark, data_dir, "listing_lines"))


def repo_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's files per language and identify its primary language."""
    lines, suffixes = read_tables(spark, data_dir, "listing_lines", "language_suffixes")
    return languages.build_language_profiles(lines, suffixes)


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest buildable repositories for each language."""
    tables = read_tables(
        spark, data_dir, "listing_lines", "language_suffixes", "build_markers"
    )
    return languages.find_largest_buildable_repos(*tables)


def language_by_build_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repository sizes by build tool and primary language."""
    tables = read_tables(
        spark, data_dir, "listing_lines", "language_suffixes", "build_markers"
    )
    return languages.summarize_sizes_by_tool_and_language(*tables)


def extension_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track line and repository counts for each extension across monthly crawls."""
    return extensions.compute_monthly_usage(
        read_table(spark, data_dir, "listing_lines")
    )


def extension_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extensions that co-occur in the same repositories."""
    return extensions.compute_cooccurrence(read_table(spark, data_dir, "listing_lines"))


def file_name_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index from file name to repositories, so new markers need no rescan."""
    lines = read_table(spark, data_dir, "listing_lines")
    return write_name_index(lines, output or create_scratch_path(spark))


def frequent_root_file_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sets of top-level files across repositories as marker candidates."""
    return file_names.find_frequent_root_file_sets(
        read_table(spark, data_dir, "listing_lines")
    )
