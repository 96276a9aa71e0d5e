"""Indexes over all file names, used to discover and look up new markers."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.pairs import filter_frequent_items
from repocensus.functions.entries import file_name, has_entry, is_top_level
from repocensus.operators.indexers import PAGE_SIZE, paginate_repos
from repocensus.operators.listings import min_repo_count, repo_ids
from repocensus.scratch import checkpoint_eagerly


def extract_file_names(lines: DataFrame) -> DataFrame:
    """Return ``file_name, repo_id`` for each line whose entry has a non-empty basename."""
    line = F.col("line")
    file_lines = lines.filter(has_entry(line) & ~line.endswith("/"))
    return file_lines.select(file_name(line).alias("file_name"), "repo_id")


def build_file_name_index(lines: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build a paginated inverted index from file names, in any folder, to their repositories."""
    return paginate_repos(extract_file_names(lines), "file_name", page_size)


def find_frequent_root_file_sets(
    lines: DataFrame, min_repos: int = 3, min_percent: float = 2
) -> DataFrame:
    """Return ``file_names, set_size, repo_count`` for each frequent itemset of top-level files."""
    min_count = min_repo_count(repo_ids(lines).count(), min_repos, min_percent)
    root_files = checkpoint_eagerly(
        extract_file_names(lines.filter(is_top_level(F.col("line")))).distinct()
    )
    frequent_items, _ = filter_frequent_items(root_files, "file_name", min_count)
    items = F.collect_list("file_name").alias("items")
    baskets = checkpoint_eagerly(
        frequent_items.groupBy("repo_id").agg(items).select("items")
    )
    # FPGrowth takes a fraction and rounds up to a count; subtract 0.5 to avoid rounding error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.select(
        F.array_join(F.sort_array("items"), "/").alias("file_names"),
        F.size("items").cast("bigint").alias("set_size"),
        F.col("freq").alias("repo_count"),
    )
