"""Pre-aggregate listings into a *digest*: a few rows per file with everything the indexes need.

Decoding files is the expensive part of indexing, so jobs with several outputs read the lines
once, store the digest and derive everything else from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.functions.entries import entry, extension, has_entry, has_suffix
from repocensus.functions.markers import CORE_MARKERS, is_marker
from repocensus.operators.indexers import CSHARP_SUFFIX, filter_by_min_count


def digest(lines: DataFrame, *also_by: str, by_extension: bool = True) -> DataFrame:
    """Count each listing's lines per ``marker`` case variant and ``extension`` (both nullable)."""
    line = F.col("line")
    marker = F.when(is_marker(line, *CORE_MARKERS.values()), entry(line))
    group_cols = [marker.alias("marker")]
    if by_extension:
        group_cols.append(extension(line).alias("extension"))
    return lines.groupBy("repo_id", "source_path", *also_by, *group_cols).agg(
        F.max("listed_at").alias("listed_at"),
        F.count_if(has_entry(line)).alias("entry_count"),
        F.count_if(has_suffix(line, CSHARP_SUFFIX)).alias("cs_count"),
    )


def extract_marker_lines(digests: DataFrame) -> DataFrame:
    """Return a digest's build files as listing lines, for use by the marker indexes."""
    return digests.select("source_path", "repo_id", F.col("marker").alias("line"))


def count_extensions(digests: DataFrame) -> DataFrame:
    """Return ``extension, file_count`` aggregated over all listing digests."""
    with_extension = digests.filter(F.col("extension").isNotNull())
    return with_extension.groupBy("extension").agg(
        F.sum("entry_count").alias("file_count")
    )


def count_csharp_files(digests: DataFrame) -> DataFrame:
    """Return ``repo_id, file_count`` for each listing with C# files."""
    counts = digests.groupBy("source_path", "repo_id").agg(
        F.sum("cs_count").alias("file_count")
    )
    return filter_by_min_count(counts, 1).drop("source_path")


def summarize_listings(digests: DataFrame) -> DataFrame:
    """Return one row per listing with its timestamp, counts and a flag for each core build tool."""
    marker = F.col("marker")
    return digests.groupBy("repo_id", "source_path").agg(
        F.max("listed_at").alias("listed_at"),
        F.sum("entry_count").alias("entry_count"),
        F.sum("cs_count").alias("cs_count"),
        *(
            (F.count_if(is_marker(marker, name)) > 0).alias(f"has_{tag}")
            for tag, name in CORE_MARKERS.items()
        ),
    )
