"""Queries that expose intermediate results of the listing indexes for debugging reports."""

from pyspark.sql import DataFrame, SparkSession

from repocensus.functions.markers import MAVEN_MARKER
from repocensus.operators import indexers
from repocensus.operators.listings import parse_entries, repo_ids
from repocensus.scratch import create_scratch_path
from repocensus.sinks import text
from repocensus.sinks.tables import write_table
from repocensus.sources.tables import read_table


def listing_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the entry and extension from each listing line and write them to a table."""
    entries = parse_entries(read_table(spark, data_dir, "listing_lines"))
    return write_table(entries, output or create_scratch_path(spark))


def entry_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with a non-null extension, as counted by the format report."""
    return parse_entries(read_table(spark, data_dir, "listing_lines")).dropna(
        subset="extension"
    )


def filter_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing lines that match the Maven build marker."""
    matches = indexers.filter_by_marker(
        read_table(spark, data_dir, "listing_lines"), MAVEN_MARKER
    )
    return matches.select("source_path", "repo_id", "line", "entry")


def filter_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that match the C# file suffix."""
    lines = read_table(spark, data_dir, "listing_lines")
    matches = indexers.filter_by_suffix(lines, indexers.CSHARP_SUFFIX)
    return matches.select("source_path", "repo_id", "entry")


def count_per_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing lines per extension, with no minimum threshold."""
    return indexers.count_extensions(read_table(spark, data_dir, "listing_lines"))


def filter_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extension counts that meet the format report's threshold."""
    return indexers.filter_by_min_count(
        count_per_extension(spark, data_dir), indexers.MIN_FORMAT_COUNT
    )


def count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count C# files per listing, including zero counts."""
    return indexers.count_files_with_suffix(
        read_table(spark, data_dir, "listing_lines")
    )


def filter_nonzero_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nonzero C# file counts per listing, including the source path the report omits."""
    return indexers.filter_by_min_count(count_per_file(spark, data_dir), 1)


def project_marker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a (marker variant, repository) pair per Maven build file, including duplicates."""
    return indexers.extract_marker_pairs(read_table(spark, data_dir, "listing_lines"))


def distinct_marker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Maven marker index as deduplicated (marker variant, repository) pairs."""
    return project_marker_pairs(spark, data_dir).distinct()


def distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Maven repository IDs."""
    return repo_ids(project_marker_pairs(spark, data_dir))


def group_repos_by_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories by Maven marker variant into sorted pages of bounded size."""
    return indexers.paginate_repos(project_marker_pairs(spark, data_dir), "entry")


def format_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the C# report as key-value lines without writing it."""
    counts = indexers.language_counts(read_table(spark, data_dir, "listing_lines"))
    return text.format_key_value_lines(counts)


def sink_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all extension counts as a text report and read its lines back."""
    output = output or create_scratch_path(spark)
    text.write_text(
        text.format_key_value_lines(count_per_extension(spark, data_dir)), output
    )
    return text.read_report(spark, output)


def sink_text_by_tag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the Maven and Gradle repositories as text partitioned by tag and read them back."""
    repos = indexers.tag_repos(read_table(spark, data_dir, "listing_lines"))
    output = output or create_scratch_path(spark)
    text.write_text_partitioned(repos, output)
    return text.read_text_partitioned(spark, output, *repos.columns)
