"""Generate text reports from listing files.

Every job takes a glob of plain or compressed listing files, each named after its repository, and an
output path that must not exist. A glob that matches nothing is an error. Except for the format
report, jobs tolerate unreadable files and list them next to the report, in a directory ending in
``-unreadable``. Each job reads the files once and also returns its result as a DataFrame.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.functions.markers import (
    COMPOSER_MARKER,
    CORE_MARKERS,
    JVM_MARKERS,
    MAVEN_MARKER,
    is_marker,
)
from repocensus.operators import digests, indexers
from repocensus.operators.indexers import CSHARP_SUFFIX, MIN_FORMAT_COUNT
from repocensus.sinks import text
from repocensus.sources.files import read_text, scan_files
from repocensus.sources.scans import (
    MaterializedScan,
    as_listing_lines,
    materialize_scan,
)


def report_formats(
    spark: SparkSession, glob: str, output: str, min_count: int = MIN_FORMAT_COUNT
) -> DataFrame:
    """Write ``<extension>: <lines>`` for the common extensions.

    An unreadable file fails this job, since the counts would otherwise be silently incomplete.
    """
    storage.require_paths_absent(spark, output)
    return text.write_key_values(
        indexers.find_common_formats(read_text(spark, glob), min_count), output
    )


def report_build_tools(
    spark: SparkSession,
    glob: str,
    output: str,
    markers: Mapping[str, str] = JVM_MARKERS,
) -> DataFrame:
    """Write the repositories of each tag to ``<output>-<tag>.txt``."""
    storage.require_paths_absent(
        spark, *(text.tagged_path(output, tag) for tag in markers)
    )
    lines = _read_marker_lines(
        spark, glob, "-".join([output, *markers]), *markers.values()
    )
    return text.write_text_by_tag(indexers.tag_repos(lines, markers), output, markers)


def report_marked_repos(
    spark: SparkSession,
    glob: str,
    output: str,
    marker: str = COMPOSER_MARKER,
    tag: str = "composer",
) -> DataFrame:
    """Write the repositories that contain ``marker`` to ``<output>-<tag>.txt``."""
    return report_build_tools(spark, glob, output, {tag: marker}).select("repo_id")


def report_marker_index(
    spark: SparkSession,
    glob: str,
    output: str,
    marker: str = MAVEN_MARKER,
    page_size: int | None = None,
) -> DataFrame:
    """Write ``<spelling>: [<repository>, ...]`` for each spelling of ``marker``.

    With a ``page_size``, each spelling gets one line per page of repositories. Without it, all of
    its repositories share a single line, which is limited to 2 GB.
    """
    storage.require_paths_absent(spark, output)
    lines = _read_marker_lines(spark, glob, output, marker)
    if page_size:
        index = indexers.build_paged_marker_index(lines, marker, page_size).drop(
            "page_no"
        )
    else:
        index = indexers.marker_index(lines, marker)
    return text.write_key_values(index, output)


def report_language_counts(
    spark: SparkSession, glob: str, output: str, suffix: str = CSHARP_SUFFIX
) -> DataFrame:
    """Write ``<repository>: <count>`` for each listing with entries that end in ``suffix``.

    Unreadable files are omitted rather than reported with a partial count.
    """
    storage.require_paths_absent(spark, output)
    lines = as_listing_lines(scan_files(spark, glob, salvage=False))
    count_scan = _materialize_scan(
        indexers.count_files_with_suffix(lines, suffix, also_by=["status", "error"]),
        output,
    )
    counts = indexers.filter_by_min_count(
        _exclude_unreadable_files(count_scan), 1
    ).select("repo_id", "file_count")
    return text.write_key_values(counts, output)


def write_all_reports(scanned: DataFrame, output: str) -> DataFrame:
    """Write all indexes of a scan's readable files to ``<output>/report=<name>``.

    The reports are ``formats``, ``pom``, ``gradle``, ``composer``, ``pom_index`` and ``csharp``.
    Returns ``report, line`` as read back from them. ``pom_index`` has a line that grows with the
    corpus, so it is written last: if it fails, the other five are still complete.
    """
    storage.require_paths_absent(scanned.sparkSession, output)
    digest_scan = _materialize_scan(
        digests.digest(as_listing_lines(scanned), "status", "error"), output
    )
    valid_digests = _exclude_unreadable_files(digest_scan)
    build_files = digests.extract_marker_lines(valid_digests)
    counts = {
        "formats": indexers.filter_by_min_count(
            digests.count_extensions(valid_digests), MIN_FORMAT_COUNT
        ),
        "csharp": digests.count_csharp_files(valid_digests),
    }
    reports = [
        text.format_key_value_lines(counts[name]).select(F.lit(name), "line")
        for name in counts
    ]
    reports.append(indexers.tag_repos(build_files, CORE_MARKERS))
    lines = reduce(DataFrame.union, reports).toDF("report", "line")
    text.write_text_partitioned(lines, output)
    pom_index = text.format_key_value_lines(indexers.marker_index(build_files))
    text.write_text(pom_index, f"{output}/report=pom_index")
    return text.read_text_partitioned(scanned.sparkSession, output, "report", "line")


def _read_marker_lines(
    spark: SparkSession, glob: str, output: str, *markers: str
) -> DataFrame:
    """Read marker lines, even from partially read files, as they still identify the build tool."""
    lines = as_listing_lines(scan_files(spark, glob))
    return _materialize_scan(
        lines, output, keep=is_marker(F.col("line"), *markers)
    ).rows


def _materialize_scan(
    scanned: DataFrame, output: str, keep: Column | None = None
) -> MaterializedScan:
    """Materialize a scan and list its unreadable files in ``<output>-unreadable``."""
    unreadable_path = f"{output.rstrip('/')}-unreadable"
    storage.require_paths_absent(scanned.sparkSession, unreadable_path)
    materialized = materialize_scan(scanned, keep)
    text.write_file_list(materialized.unreadable, unreadable_path)
    return materialized


def _exclude_unreadable_files(scan: MaterializedScan) -> DataFrame:
    return scan.rows.join(scan.unreadable, "source_path", "anti")
