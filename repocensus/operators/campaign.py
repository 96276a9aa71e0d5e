"""Join listings with logs to report analysis progress and findings across the corpus.

Both sides are first aggregated to a few rows per repository or log, so no join here operates on
individual lines or runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repocensus.distributed.balance import assign_balanced_batches
from repocensus.distributed.ranking import add_running_totals
from repocensus.distributed.skew import spread_join
from repocensus.functions.entries import has_suffix
from repocensus.functions.markers import CORE_MARKERS, is_marker
from repocensus.functions.paths import strip_suffix
from repocensus.operators.blocks import find_unfinished_logs
from repocensus.operators.build_tools import get_repo_tags_with_default
from repocensus.operators.indexers import CSHARP_SUFFIX
from repocensus.operators.languages import (
    count_files_per_language,
    get_primary_languages,
)
from repocensus.operators.listings import diff_listing_pairs, get_repo_files
from repocensus.operators.rule_changes import compare_analyses
from repocensus.operators.runs import extract_runs_with_location
from repocensus.operators.versions import (
    pair_consecutive_files,
    get_listing_times,
    get_log_times,
    get_latest_records,
)
from repocensus.scratch import checkpoint_eagerly

LOG_SUFFIX = ".log"
_LOG_KEYS = ["project_name", "source_path"]


def with_repo_id(df: DataFrame) -> DataFrame:
    """Add ``repo_id``, derived by stripping a trailing ``.log`` from ``project_name``."""
    return df.withColumn("repo_id", strip_suffix(F.col("project_name"), LOG_SUFFIX))


def count_issues_per_log(log_lines: DataFrame) -> DataFrame:
    """Return ``project_name, source_path, issue_count`` for each log with a run.

    Evaluated eagerly, so a malformed count raises even if a later join has nothing to match.
    """
    runs_by_log = extract_runs_with_location(log_lines).groupBy(*_LOG_KEYS)
    return checkpoint_eagerly(
        runs_by_log.agg(F.sum("issue_count").alias("issue_count"))
    )


def build_issue_labels(log_lines: DataFrame) -> DataFrame:
    """Return ``repo_id, has_issues`` for each repository with a run."""
    logs = with_repo_id(count_issues_per_log(log_lines))
    return logs.groupBy("repo_id").agg(
        F.bool_or(F.col("issue_count") > 0).alias("has_issues")
    )


def get_log_states(log_lines: DataFrame) -> DataFrame:
    """Return each log with its repository, timestamp and ``unfinished`` flag."""
    unfinished = find_unfinished_logs(log_lines).withColumn("unfinished", F.lit(True))
    logs = with_repo_id(get_log_times(log_lines))
    return logs.join(unfinished, "source_path", "left").fillna({"unfinished": False})


def compute_coverage_by_tool(
    lines: DataFrame, log_lines: DataFrame, markers: DataFrame
) -> DataFrame:
    """Count the repositories listed, analyzed, with results and with issues, per build tool."""
    logged = with_repo_id(log_lines.select("project_name").distinct())
    logged = logged.select("repo_id", F.lit(True).alias("logged")).distinct()
    return (
        get_repo_tags_with_default(lines, markers)
        .join(logged, "repo_id", "left")
        .join(build_issue_labels(log_lines), "repo_id", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("repo_count"),
            F.count("logged").alias("logged_count"),
            F.count("has_issues").alias("completed_count"),
            F.count_if("has_issues").alias("with_issues_count"),
        )
    )


def find_backlog(lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return indexed repositories whose analysis ``never`` ran, is ``unfinished`` or is ``stale``.

    A repository is indexed if it has a core build marker or C# files.
    """
    line = F.col("line")
    is_indexed = has_suffix(line, CSHARP_SUFFIX) | is_marker(
        line, *CORE_MARKERS.values()
    )
    candidates = (
        lines.groupBy("repo_id")
        .agg(
            F.bool_or(is_indexed).alias("is_indexed"),
            F.max("listed_at").alias("last_listed"),
        )
        .filter("is_indexed")
    )
    latest_logs = get_latest_records(
        get_log_states(log_lines), ["repo_id"], ["logged_at", "source_path"]
    )
    reason = (
        F.when(F.col("source_path").isNull(), "never")
        .when(F.col("unfinished"), "unfinished")
        .when(F.col("last_listed") > F.col("logged_at"), "stale")
    )
    return (
        candidates.join(latest_logs, "repo_id", "left")
        .filter(reason.isNotNull())
        .select(
            "repo_id",
            reason.alias("reason"),
            "last_listed",
            F.col("logged_at").alias("last_logged"),
        )
    )


def assign_backlog_batches(
    lines: DataFrame, log_lines: DataFrame, num_batches: int
) -> DataFrame:
    """Return ``repo_id, file_count, batch_no`` for :func:`find_backlog`, balanced by file count."""
    file_counts = (
        get_repo_files(lines).groupBy("repo_id").agg(F.count("*").alias("file_count"))
    )
    backlog = file_counts.join(find_backlog(lines, log_lines), "repo_id", "semi")
    return assign_balanced_batches(backlog, "repo_id", "file_count", num_batches)


def rank_issue_density(
    lines: DataFrame, log_lines: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Rank repositories within their primary language by their latest issues per source file.

    Repositories with the same density share a ``place``. Only distinct densities are ranked, since
    many of a language's repositories can be tied at zero.
    """
    results = with_repo_id(
        get_log_times(log_lines).join(count_issues_per_log(log_lines), _LOG_KEYS)
    )
    repos = checkpoint_eagerly(
        get_primary_languages(count_files_per_language(lines, suffixes))
        .join(
            get_latest_records(results, ["repo_id"], ["logged_at", "source_path"]),
            "repo_id",
        )
        .select(
            "repo_id",
            "language_name",
            F.col("file_count").alias("source_files"),
            "issue_count",
            (F.col("issue_count") / F.col("file_count")).alias("issues_per_file"),
        )
    )
    rank_keys = ["language_name", "issues_per_file"]
    density_counts = repos.groupBy(*rank_keys).count()
    running_totals = add_running_totals(
        density_counts, ["language_name"], "issues_per_file", F.col("count")
    )
    higher_density_count = F.col("group_weight") - F.col("running_weight")
    ranks = running_totals.select(*rank_keys, (higher_density_count + 1).alias("place"))
    return spread_join(repos, ranks, rank_keys).select(*repos.columns, "place")


def find_missed_rules(
    lines: DataFrame, log_lines: DataFrame, suffixes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return default rules for each analyzed repository's languages with no completed run on it."""
    analyzed = with_repo_id(log_lines.select("project_name").distinct())
    completed = (
        with_repo_id(extract_runs_with_location(log_lines))
        .select("repo_id", "rule_id")
        .distinct()
    )
    return (
        count_files_per_language(lines, suffixes)
        .join(analyzed, "repo_id", "semi")
        .join(catalog.filter("is_default"), "language_name")
        .join(completed, ["repo_id", "rule_id"], "anti")
        .select("repo_id", "rule_id", "language_name", "file_count")
    )


def compute_unfinished_rate_by_size(
    lines: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Compute the share of unfinished logs per power-of-two bucket of repository file count."""
    sizes = (
        get_repo_files(lines)
        .groupBy("repo_id")
        .agg(size_class(F.count("*")).alias("size_class"))
    )
    return (
        get_log_states(log_lines)
        .join(sizes, "repo_id", "left")
        .fillna({"size_class": 0})
        .groupBy("size_class")
        .agg(
            F.count("*").alias("log_count"),
            F.count_if("unfinished").alias("unfinished_count"),
        )
        .withColumn("unfinished_rate", F.col("unfinished_count") / F.col("log_count"))
    )


def size_class(count: Column) -> Column:
    """Round a positive ``count`` down to a power of two, without floating-point error."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(count)) - 1
    )


def join_listings_as_of(lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return each log with its repository's latest ``listing`` path as of the log's time, or null.

    The as-of join is implemented by unioning listings and logs into one timeline per repository.
    """
    listings = get_listing_times(lines).dropna(subset="listed_at")
    timeline = listings.unionByName(
        with_repo_id(get_log_times(log_lines)), allowMissingColumns=True
    )
    is_log = F.col("project_name").isNotNull()
    as_of_window = Window.partitionBy("repo_id").orderBy(
        F.coalesce("listed_at", "logged_at"), is_log, "source_path"
    )
    latest_listing = F.last(
        F.when(~is_log, F.col("source_path")), ignorenulls=True
    ).over(as_of_window)
    return (
        timeline.withColumn("listing", latest_listing).filter(is_log).drop("listed_at")
    )


def find_log_pairs_with_same_files(lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return the pairs of consecutive logs whose listings contain the same set of entries.

    Entries are compared only for the pairs that have two different listings.
    """
    logs = join_listings_as_of(lines, log_lines)
    pairs = pair_consecutive_files(
        logs, "project_name", "logged_at", "listing"
    ).dropna()
    pairs = checkpoint_eagerly(with_repo_id(pairs))
    listing_cols = ["repo_id", "old_listing", "new_listing"]
    path_cols = ["repo_id", "old_path", "new_path"]
    to_compare = pairs.filter(F.col("old_listing") != F.col("new_listing")).select(
        *listing_cols
    )
    changed_pairs = diff_listing_pairs(
        lines, to_compare.distinct().toDF(*path_cols)
    ).select(*path_cols)
    return pairs.join(
        changed_pairs.distinct().toDF(*listing_cols), listing_cols, "anti"
    )


def compute_rule_stability(lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Compute each rule's issue count change rate over consecutive analyses of the same files."""
    issues_changed = F.col("old_issues") != F.col("new_issues")
    return (
        compare_analyses(
            extract_runs_with_location(log_lines),
            find_log_pairs_with_same_files(lines, log_lines),
        )
        .filter(issues_changed.isNotNull())
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("compared_count"),
            F.count_if(issues_changed).alias("changed_count"),
        )
        .withColumn("changed_share", F.col("changed_count") / F.col("compared_count"))
    )
