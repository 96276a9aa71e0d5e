"""Migrate the run table to another table format and verify that no data was lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.sinks.warehouse import ensure_table, read_runs


class MigrationError(RuntimeError):
    """The rows of the target table do not match those of the source table."""


def migrate_table(
    spark: SparkSession,
    table: str,
    new_table: str,
    table_format: str,
    location: str | None = None,
) -> None:
    """Copy a table to a new one in another format, and verify that both contain the same rows.

    The source is never modified. An interrupted call is safe to retry: a non-empty target is only
    validated, not reloaded. If validation fails, nothing should be loaded into the target.
    """
    source_df = spark.table(table)
    ensure_table(
        spark, new_table, source_df.schema, location=location, table_format=table_format
    )
    if spark.table(new_table).isEmpty():
        source_df.write.insertInto(new_table)
    if difference := diff_rows(source_df, spark.table(new_table)).first():
        raise MigrationError(
            f"{new_table} differs from {table}, for one in {difference}"
        )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``row`` whose counts differ, with ``surplus`` as the new count minus the old."""
    old, new = (
        df.select(F.struct("*").alias("row"), F.lit(sign).alias("surplus"))
        for df, sign in [(old, -1), (new, 1)]
    )
    count_diffs = old.union(new).groupBy("row").agg(F.sum("surplus").alias("surplus"))
    return count_diffs.filter(F.col("surplus") != 0)


def summarize_run_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the table format and the run, project, entry point and issue counts per rule."""
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table})
    table_format = details.filter(F.col("col_name") == "Provider").first().data_type
    return (
        read_runs(spark, table)
        .groupBy("rule_id", F.lit(table_format).alias("table_format"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_distinct("project_name").alias("project_count"),
            F.sum("entry_point_count").alias("entry_point_count"),
            F.sum("issue_count").alias("issue_count"),
        )
    )
