"""Queries that extract rule runs from shipped log lines and audit log quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.functions.log_patterns import parse_count
from repocensus.jobs.backlog import load_backlog, read_loaded_runs
from repocensus.jobs.log_loads import append_runs
from repocensus.jobs.migration import migrate_table, summarize_run_table
from repocensus.operators import blocks, log_audits, runs
from repocensus.operators.templates import mine_templates
from repocensus.scratch import checkpoint_eagerly, create_scratch_path
from repocensus.sinks import warehouse
from repocensus.sources.tables import read_table


def rule_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append completed rule runs to a run table and return the table."""
    log_lines = read_table(spark, data_dir, "log_lines")
    with warehouse.table_name_for_call(spark) as table:
        append_runs(log_lines, table, location=output or create_scratch_path(spark))
        return warehouse.read_runs(spark, table)


def rule_runs_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new runs to a run table, seeding it with historical runs if the output is empty."""
    output = output or create_scratch_path(spark)
    if not storage.list_names(spark, output):
        sink_table_append(spark, data_dir, output)
    return rule_runs(spark, data_dir, output)


def rule_runs_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the logs, stopping after the first of two commits and then resuming the load."""
    output = output or create_scratch_path(spark)
    log_lines = read_table(spark, data_dir, "log_lines")
    load_backlog(log_lines, output, commits=2, stop_after=1)
    load_backlog(log_lines, output, commits=1)
    return read_loaded_runs(spark, output)


def warehouse_migration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "orc",
) -> DataFrame:
    """Migrate historical runs to another format, append new runs and return totals per stage."""
    output = output or create_scratch_path(spark)
    storage.require_paths_absent(spark, f"{output}/old", f"{output}/new")
    history = warehouse.to_run_table_rows(read_table(spark, data_dir, "rule_history"))

    def summarize_stage(stage: str, table: str) -> DataFrame:
        return checkpoint_eagerly(
            summarize_run_table(spark, table).select(F.lit(stage).alias("stage"), "*")
        )

    with warehouse.table_name_for_call(
        spark
    ) as old_table, warehouse.table_name_for_call(spark) as new_table:
        warehouse.append_to_table(history, old_table, location=f"{output}/old")
        migrate_table(
            spark, old_table, new_table, table_format, location=f"{output}/new"
        )
        migrated_totals = summarize_stage("moved", new_table)
        append_runs(
            read_table(spark, data_dir, "log_lines"),
            new_table,
            table_format=table_format,
        )
        return (
            summarize_stage("old", old_table)
            .union(migrated_totals)
            .union(summarize_stage("loaded", new_table))
        )


def sink_table_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append historical runs to a run table and return the table with its stored schema."""
    history = warehouse.to_run_table_rows(read_table(spark, data_dir, "rule_history"))
    with warehouse.table_name_for_call(spark) as table:
        warehouse.append_to_table(
            history, table, location=output or create_scratch_path(spark)
        )
        return spark.table(table)


def project_table_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load would append to the run table, without writing them."""
    return warehouse.to_run_table_rows(
        runs.extract_runs(read_table(spark, data_dir, "log_lines"))
    )


def log_rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the begin, issues and done lines independently of the surrounding lines."""
    return blocks.parse_rule_lines(read_table(spark, data_dir, "log_lines"))


def log_begin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that start a rule block and report its entry point count."""
    begin_lines = log_rule_lines(spark, data_dir).dropna(subset="entry_digits")
    return begin_lines.select(
        "source_path", "line_order", "begin_rule_id", "entry_digits"
    )


def log_issue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that report a rule's issue count."""
    issue_lines = log_rule_lines(spark, data_dir).dropna(subset="issue_digits")
    return issue_lines.select(
        "source_path", "line_order", "issues_rule_id", "issue_digits"
    )


def log_done_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the done lines, which close the current rule block if one is open."""
    return (
        log_rule_lines(spark, data_dir)
        .filter("is_done")
        .select("source_path", "line_order")
    )


def log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged entry point and issue counts, returning null for malformed values."""
    kind_by_column = {"entry_digits": "entrypoints", "issue_digits": "issues"}
    return (
        log_rule_lines(spark, data_dir)
        .withColumnsRenamed(kind_by_column)
        .unpivot(
            ["source_path", "line_order"],
            list(kind_by_column.values()),
            "kind",
            "digits",
        )
        .dropna(subset="digits")
        .withColumn("value", parse_count(F.col("digits")))
    )


def segment_rule_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with its enclosing block so that messages can be traced to a rule."""
    return blocks.block_lines(read_table(spark, data_dir, "log_lines"))


def reduce_rule_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its source block and duration."""
    return runs.timed_runs(read_table(spark, data_dir, "log_lines"))


def unfinished_rule_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule blocks left unfinished by interrupted analyses, which are skipped on load."""
    return blocks.unfinished_blocks(read_table(spark, data_dir, "log_lines"))


def log_protocol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule lines that a load ignores, overwrites or attributes to another rule."""
    return log_audits.protocol_problems(read_table(spark, data_dir, "log_lines"))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log for completeness, since missing lines affect which runs are extracted."""
    return log_audits.delivery_problems(read_table(spark, data_dir, "log_lines"))


def log_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing line ranges so that they can be redelivered."""
    return log_audits.missing_ranges(read_table(spark, data_dir, "log_lines"))


def log_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by message and active rule to prioritize fixes."""
    return log_audits.error_groups(read_table(spark, data_dir, "log_lines"))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from the remaining log messages to detect new or changed analyzer output."""
    return mine_templates(read_table(spark, data_dir, "log_lines"))
