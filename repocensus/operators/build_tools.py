"""Detect repository build tools using a ``marker, tag`` lookup table.

The marker table is joined without a hint. Spark broadcasts it after checking its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repocensus.functions import paths
from repocensus.functions.entries import entry, file_name, is_top_level
from repocensus.functions.markers import fold_case
from repocensus.operators.listings import repo_ids
from repocensus.operators.versions import chronological_window, get_listing_times

NO_TOOL = "none"


def find_build_files(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the lines that match a marker in any folder, with their ``entry``, one row per tag."""
    line = F.col("line")
    matched = lines.join(
        markers, fold_case(file_name(line)) == fold_case(F.col("marker"))
    )
    return matched.withColumn("entry", entry(line))


def find_root_build_files(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the top-level matches of :func:`find_build_files`. Only these tag a repository."""
    return find_build_files(lines.filter(is_top_level(F.col("line"))), markers)


def route_repos(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return distinct ``tag, entry, repo_id`` rows, preserving each entry's original case."""
    return (
        find_root_build_files(lines, markers)
        .select("tag", "entry", "repo_id")
        .distinct()
    )


def get_repo_tags(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the distinct ``repo_id, tag`` pairs."""
    return find_root_build_files(lines, markers).select("repo_id", "tag").distinct()


def get_repo_tags_with_default(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return :func:`get_repo_tags`, plus the tag ``none`` for each untagged repository."""
    tagged = repo_ids(lines).join(get_repo_tags(lines, markers), "repo_id", "left")
    return tagged.fillna({"tag": NO_TOOL})


def count_tool_combinations(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return ``tools, repo_count, share`` for each exact set of tags, such as ``gradle+npm``."""
    counts = (
        _with_tools(repo_ids(lines), lines, markers, ["repo_id"])
        .groupBy("tools")
        .agg(F.count("*").alias("repo_count"))
    )
    total = counts.select(F.sum("repo_count")).scalar()
    return counts.withColumn("share", F.col("repo_count") / total)


def compute_tool_history(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's build tools from consecutive listings."""
    listings = _with_tools(
        get_listing_times(lines), lines, markers, ["repo_id", "source_path"]
    )
    time_window = chronological_window("repo_id", "listed_at")
    tools_changed = ~F.lag("tools").over(time_window).eqNullSafe(F.col("tools"))
    versions = (
        listings.withColumn("changes", tools_changed)
        .withColumn("version_no", F.count_if("changes").over(time_window))
        .groupBy("repo_id", "version_no", "tools")
        .agg(
            F.count("*").alias("listing_count"),
            F.min(F.when(F.col("changes"), F.col("listed_at"))).alias("valid_from"),
        )
    )
    version_window = Window.partitionBy("repo_id").orderBy("version_no")
    return versions.withColumns(
        {
            "valid_to": F.lead("valid_from").over(version_window),
            "is_current": F.lead("version_no").over(version_window).isNull(),
        }
    )


def count_tool_migrations(history: DataFrame) -> DataFrame:
    """Count the migrations from one tool set to another, and the repositories that made them."""
    previous_tools = F.lag("tools").over(
        Window.partitionBy("repo_id").orderBy("version_no")
    )
    return (
        history.withColumn("from_tools", previous_tools)
        .dropna(subset="from_tools")
        .groupBy("from_tools", F.col("tools").alias("to_tools"))
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("repo_id").alias("repo_count"),
        )
    )


def find_nested_build_roots(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Return ``repo_id, tag, build_root, nested_count`` for tools with markers only in subfolders.

    ``build_root`` is the shallowest of those folders, with ties broken by name.
    """
    entry_path = F.col("entry")
    location = F.struct(
        paths.depth(entry_path).alias("depth"),
        paths.strip_suffix(paths.folder(entry_path), "/").alias("build_root"),
    )
    return (
        find_build_files(lines, markers)
        .select("repo_id", "tag", "entry")
        .distinct()
        .groupBy("repo_id", "tag")
        .agg(F.min(location).alias("shallowest"), F.count("*").alias("nested_count"))
        .filter(F.col("shallowest.depth") > 0)
        .select("repo_id", "tag", "shallowest.build_root", "nested_count")
    )


def _with_tools(
    df: DataFrame, lines: DataFrame, markers: DataFrame, join_keys: list[str]
) -> DataFrame:
    tools = (
        find_root_build_files(lines, markers)
        .groupBy(*join_keys)
        .agg(_concat_tags().alias("tools"))
    )
    return df.join(tools, join_keys, "left").fillna({"tools": NO_TOOL})


def _concat_tags() -> Column:
    return F.array_join(F.sort_array(F.collect_set("tag")), "+")
