"""The warehouse run table: an append-only catalog table populated by log loads."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repocensus import storage
from repocensus.scratch import checkpoint_eagerly

DEFAULT_FORMAT = "parquet"

# Maps each column name used by operators to its (name, type) in the table.
RUN_COLUMNS = {
    "project_name": ("projectName", "string"),
    "rule_id": ("ruleId", "string"),
    "entry_point_count": ("entryPointCount", "bigint"),
    "issue_count": ("issueCount", "bigint"),
}


class SchemaMismatchError(ValueError):
    """Raised when the target table's schema differs from that of the data being appended."""


def to_run_table_rows(runs_df: DataFrame) -> DataFrame:
    """Rename and cast the columns of ``runs_df`` to match the run table schema."""
    return runs_df.select(
        [
            F.col(name).cast(dtype).alias(table_col)
            for name, (table_col, dtype) in RUN_COLUMNS.items()
        ]
    )


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """Read a run table and rename its columns to the names used by operators."""
    return spark.table(table).select(
        [F.col(table_col).alias(name) for name, (table_col, _) in RUN_COLUMNS.items()]
    )


def append_to_table(
    df: DataFrame,
    table: str,
    *,
    location: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Append ``df`` to a catalog table.

    A missing table is created in ``table_format``, at ``location`` if provided. An existing table
    keeps its format and must have a matching schema. ``df`` is fully materialized before the table
    is modified, so an upstream failure appends nothing, regardless of the output committer.
    """
    spark = df.sparkSession
    df = checkpoint_eagerly(df)
    ensure_table(spark, table, df.schema, location=location, table_format=table_format)
    df.write.insertInto(table)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    *,
    location: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Ensure ``table`` exists with ``schema``, creating it over any files at ``location``."""
    if spark.catalog.tableExists(table):
        _require_schema(table, spark.table(table).schema, schema)
        return
    location = location and storage.qualify_path(spark, location)
    names = storage.list_names(spark, location) if location else []
    has_data_files = any(name[0] not in "._" for name in names)
    # Text formats do not store a schema, so there is nothing to validate.
    if has_data_files and table_format.lower() not in ("csv", "json"):
        _require_schema(
            location, spark.read.load(location, table_format).schema, schema
        )
    spark.catalog.createTable(table, location, table_format, schema.toNullable())


@contextmanager
def table_name_for_call(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary table name and drop the table on exit.

    An external table (one created with an explicit location) keeps its data files.
    """
    table = f"runs_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _require_schema(target: str, actual: StructType, expected: StructType) -> None:
    if actual.simpleString() != expected.simpleString():
        raise SchemaMismatchError(
            f"{target} has {actual.simpleString()}, expected {expected.simpleString()}"
        )
