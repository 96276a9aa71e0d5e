"""Tables derived from the append-only run table: current results and a compacted history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.operators.rule_stats import aggregate_runs
from repocensus.operators.runs import RUN_VALUE_COLUMNS, extract_runs_with_location
from repocensus.operators.versions import get_log_times, get_latest_records
from repocensus.sinks.commits import CommitFolder

_KEY_COLUMNS = ["project_name", "rule_id"]
_RESULTS_SCHEMA = (
    "project_name string, rule_id string, source_path string, run_count bigint, "
    "entry_point_count bigint, issue_count bigint, logged_at timestamp_ntz"
)


def merge_history(history: DataFrame, root: str) -> None:
    """Backfill results from earlier loads. They lack a timestamp, so any log supersedes them."""
    _upsert_results(aggregate_runs(history, *_KEY_COLUMNS), root)


def merge_logs(log_lines: DataFrame, root: str) -> None:
    """Upsert the result for each project and rule from the latest log that ran that pair.

    Logs can be merged late, twice or in any order, and no pair is ever removed.
    """
    totals = aggregate_runs(
        extract_runs_with_location(log_lines), *_KEY_COLUMNS, "source_path"
    )
    _upsert_results(
        totals.join(get_log_times(log_lines), ["project_name", "source_path"]), root
    )


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Return the result for each project and rule as of the last committed merge."""
    return (
        CommitFolder(spark, root)
        .read_latest("results", _RESULTS_SCHEMA)
        .drop("logged_at")
    )


def compact_history(history: DataFrame, root: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in ``copies``.

    The table is published only if the written ``copies`` sum to the row count of ``history``.
    """
    with CommitFolder(history.sparkSession, root).commit() as commit:
        deduplicated = history.groupBy(*RUN_VALUE_COLUMNS).agg(
            F.count("*").alias("copies")
        )
        compacted = commit.write("runs", deduplicated)
        copies = compacted.select(F.sum("copies")).first()[0] or 0
        row_count = history.count()
        if copies != row_count:
            raise ValueError(
                f"The compact table holds {copies} copies, but its source {row_count} rows"
            )
    return compacted


def _upsert_results(results: DataFrame, root: str) -> None:
    folder = CommitFolder(results.sparkSession, root)
    with folder.commit() as commit:
        existing = folder.read_latest("results", _RESULTS_SCHEMA)
        combined = existing.unionByName(results, allowMissingColumns=True)
        commit.write(
            "results",
            get_latest_records(combined, _KEY_COLUMNS, ["logged_at", "source_path"]),
        )
