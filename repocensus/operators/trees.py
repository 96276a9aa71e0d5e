"""Aggregations over repository folder trees.

Files are first counted per folder, so only folders are exploded to their ancestors. Small
repositories are partitioned by ``repo_id``, so their rows are aggregated before the next shuffle.
Large repositories are partitioned by repository *and* path to avoid skew.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repocensus.distributed.skew import MAX_HOT_KEYS, ROWS_PER_TASK, spread_join
from repocensus.functions import paths
from repocensus.functions.entries import has_suffix
from repocensus.functions.markers import CORE_MARKERS, is_marker
from repocensus.operators.indexers import CSHARP_SUFFIX
from repocensus.operators.listings import get_repo_files
from repocensus.scratch import checkpoint_eagerly


def compute_folder_totals(lines: DataFrame) -> DataFrame:
    """Return the recursive, direct and C# file counts for every folder of each repository."""
    is_csharp = has_suffix(F.col("entry"), CSHARP_SUFFIX)
    small_repo_folders, large_repo_folders = _split_folder_counts_by_repo_size(
        lines, F.count_if(is_csharp).alias("cs_files")
    )
    return _roll_up_to_ancestors(small_repo_folders).union(
        _roll_up_to_ancestors(large_repo_folders)
    )


def _roll_up_to_ancestors(folder_counts: DataFrame) -> DataFrame:
    """Roll up each folder's counts into the totals for itself and all of its ancestors."""
    is_direct = F.col("folder") == F.col("home")
    return (
        _explode_ancestor_folders(folder_counts)
        .groupBy("repo_id", "folder")
        .agg(
            F.max("depth").cast("bigint").alias("depth"),
            F.sum("files").alias("total_files"),
            F.sum(F.when(is_direct, F.col("files")).otherwise(0)).alias("direct_files"),
            F.sum("cs_files").alias("cs_files"),
        )
    )


def compute_module_tree(lines: DataFrame) -> DataFrame:
    """Return ``repo_id, module_path, parent_path, depth, file_count`` per folder with a build file.

    Each file counts toward its nearest enclosing module. Files outside any module are excluded.
    """
    is_build_file = is_marker(paths.base_name(F.col("entry")), *CORE_MARKERS.values())
    small_repo_folders, large_repo_folders = _split_folder_counts_by_repo_size(
        lines, F.bool_or(is_build_file).alias("is_module")
    )
    folder_counts = checkpoint_eagerly(
        _truncate_to_module_depth(small_repo_folders)
    ).unionByName(large_repo_folders)
    modules = folder_counts.filter("is_module").select(
        "repo_id", F.col("home").alias("folder")
    )
    enclosing_modules = spread_join(
        _explode_ancestor_folders(folder_counts), modules, ["repo_id", "folder"]
    )

    # Enclosing module paths are prefixes of the folder path, so their lengths identify them.
    path_length = F.length("folder")
    is_ancestor = F.col("is_module") & (F.col("folder") != F.col("home"))
    module_assignments = enclosing_modules.groupBy("repo_id", "home", "files").agg(
        F.max(path_length).alias("module_length"),
        F.max(F.when(is_ancestor, path_length)).alias("parent_length"),
        F.count_if(is_ancestor).alias("ancestors"),
    )
    return (
        module_assignments.withColumn("module_path", F.left("home", "module_length"))
        .groupBy("repo_id", "module_path")
        .agg(
            F.left("module_path", F.max("parent_length")).alias("parent_path"),
            F.max("ancestors").alias("depth"),
            F.sum("files").alias("file_count"),
        )
    )


def _split_folder_counts_by_repo_size(
    lines: DataFrame, extra_agg: Column
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`_count_files_per_folder` results for small and large repositories separately.

    Small repositories are partitioned by ``repo_id``, so further aggregation needs no shuffle.
    """
    is_large, num_partitions = _measure_repos(lines)
    # Text before the last space or tab is not part of the entry; drop it to reduce shuffle size.
    last_field = F.substring_index(F.substring_index("line", "\t", -1), " ", -1).alias(
        "line"
    )
    small_repo_lines = (
        lines.filter(~is_large)
        .select("repo_id", last_field)
        .repartition(num_partitions, "repo_id")
    )
    files = get_repo_files(small_repo_lines).union(
        get_repo_files(lines.filter(is_large))
    )
    folder_counts = checkpoint_eagerly(_count_files_per_folder(files, extra_agg))
    return folder_counts.filter(~is_large).repartition(
        num_partitions, "repo_id"
    ), folder_counts.filter(is_large)


def _measure_repos(lines: DataFrame) -> tuple[Column, int]:
    """Return a predicate matching large repositories and the partition count for all lines.

    A large repository is a hot key that would overload a task or make it a straggler. Any
    repository outside the ``MAX_HOT_KEYS`` largest holds a small share of the lines and is treated
    as small. The sizes affect only partitioning, never the result.
    """
    repo_id = F.col("repo_id")
    line_count = F.col("count")
    repo_sizes = checkpoint_eagerly(lines.groupBy(repo_id).count())
    total_lines = repo_sizes.agg(F.sum(line_count)).first()[0] or 0
    size_threshold = min(ROWS_PER_TASK, total_lines // MAX_HOT_KEYS)
    hot_keys = (
        repo_sizes.filter(line_count > size_threshold)
        .orderBy(line_count.desc())
        .take(MAX_HOT_KEYS)
    )
    is_large = repo_id.isNull() | repo_id.isin(
        [key for key, _ in hot_keys if key is not None]
    )
    default_parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return is_large, max(default_parallelism, math.ceil(total_lines / ROWS_PER_TASK))


def _count_files_per_folder(files: DataFrame, extra_agg: Column) -> DataFrame:
    """Count the ``files`` directly in each folder (``home``) and compute ``extra_agg``."""
    files_by_folder = files.groupBy(
        "repo_id", paths.folder(F.col("entry")).alias("home")
    )
    return files_by_folder.agg(F.count("*").alias("files"), extra_agg)


def _truncate_to_module_depth(folder_counts: DataFrame) -> DataFrame:
    """Merge folders deeper than a repository's deepest module into their ancestor at that depth.

    This preserves their enclosing modules. Repositories without a module are excluded.
    """
    folder_path = F.col("home")
    depth = paths.depth(F.col("home"))
    max_module_depth = F.max(F.when(F.col("is_module"), depth)).over(
        Window.partitionBy("repo_id")
    )
    return (
        folder_counts.withColumn("deepest", max_module_depth)
        .filter(F.col("deepest").isNotNull())
        .groupBy(
            "repo_id",
            paths.folder_at_depth(folder_path, F.least(depth, "deepest")).alias("home"),
        )
        .agg(F.sum("files").alias("files"), F.bool_or("is_module").alias("is_module"))
    )


def _explode_ancestor_folders(folder_counts: DataFrame) -> DataFrame:
    """Return one row per ``folder`` from the root to ``home`` inclusive, with its ``depth``."""
    folder_path = F.col("home")
    levels = folder_counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), paths.depth(folder_path)))
    )
    return levels.withColumn(
        "folder", paths.folder_at_depth(folder_path, F.col("depth"))
    )
