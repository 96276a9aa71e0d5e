"""File extension usage and co-occurrence across repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.pairs import count_shared_groups, filter_frequent_items
from repocensus.functions.entries import extension
from repocensus.functions.times import month_start
from repocensus.operators.listings import min_repo_count, repo_ids
from repocensus.scratch import checkpoint_eagerly


def compute_monthly_usage(lines: DataFrame) -> DataFrame:
    """Compute each extension's line count, repository count and repository share by crawl month."""
    dated = lines.filter(F.col("listed_at").isNotNull()).select(
        month_start(F.col("listed_at")).alias("crawl_month"),
        extension(F.col("line")).alias("extension"),
        "repo_id",
    )
    monthly_totals = dated.groupBy("crawl_month").agg(
        F.count_distinct("repo_id").alias("month_repos")
    )
    usage = dated.groupBy("crawl_month", "extension").agg(
        F.count("extension").alias("line_count"),
        F.count_distinct("repo_id").alias("repo_count"),
    )
    # The totals are safe to broadcast: one row per calendar month, regardless of corpus size.
    return (
        usage.filter(F.col("line_count") > 0)
        .join(F.broadcast(monthly_totals), "crawl_month")
        .withColumn("repo_share", F.col("repo_count") / F.col("month_repos"))
        .drop("month_repos")
    )


def compute_cooccurrence(
    lines: DataFrame, min_repos: int = 2, min_percent: float = 1
) -> DataFrame:
    """Return the extension pairs whose co-occurrence in repositories meets the minimum support.

    ``lift`` is the observed repository count divided by the count expected under independence.
    """
    total_repos = repo_ids(lines).count()
    min_count = min_repo_count(total_repos, min_repos, min_percent)
    repo_extensions = lines.select(
        "repo_id", extension(F.col("line")).alias("extension")
    )
    frequent_items, supports = filter_frequent_items(
        checkpoint_eagerly(repo_extensions.distinct()), "extension", min_count
    )
    pairs = count_shared_groups(
        frequent_items, supports, "repo_id", "extension", min_count
    )
    lift = F.col("shared") / F.col("support_a") * total_repos / F.col("support_b")
    return pairs.select(
        F.col("item_a").alias("extension_a"),
        F.col("item_b").alias("extension_b"),
        F.col("shared").alias("repo_count"),
        lift.alias("lift"),
    )
