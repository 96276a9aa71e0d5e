"""Input table schemas and readers. Each table is stored as ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LANDED_FILES_SCHEMA = "source_path string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "listing_lines": "source_path string, repo_id string, line string, listed_at timestamp_ntz",
    "log_lines": (
        "source_path string, project_name string, line_order bigint, line string, "
        "logged_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "listing_files": _LANDED_FILES_SCHEMA,
    "log_files": _LANDED_FILES_SCHEMA,
    "rule_history": (
        "project_name string, rule_id string, entry_point_count bigint, issue_count bigint"
    ),
    "build_markers": "marker string, tag string",
    "language_suffixes": "suffix string, language_name string",
    "rule_catalog": (
        "rule_id string, language_name string, category string, severity string, is_default boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
