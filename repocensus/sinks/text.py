"""Text report sink. A report is a directory of part files with no guaranteed line order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from repocensus import storage
from repocensus.scratch import checkpoint_eagerly


def format_key_value_lines(df: DataFrame) -> DataFrame:
    """Format two columns as a ``line`` column: ``key: value``, or ``key: [a, b]`` for arrays."""
    key_column, value_column = df.columns
    if isinstance(df.schema[value_column].dataType, ArrayType):
        formatted_value = F.concat(
            F.lit("["), F.array_join(value_column, ", "), F.lit("]")
        )
    else:
        formatted_value = F.col(value_column).cast("string")
    return df.select(F.concat(key_column, F.lit(": "), formatted_value).alias("line"))


def write_text(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as a new report."""
    df.write.text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into a DataFrame with a single ``line`` column."""
    return spark.read.schema("line string").text(path, lineSep="\n")


def write_key_values(df: DataFrame, path: str) -> DataFrame:
    """Write a ``key: value`` report and return ``df``, checkpointed to avoid recomputation."""
    df = checkpoint_eagerly(df)
    write_text(format_key_value_lines(df), path)
    return df


def tagged_path(prefix: str, tag: str) -> str:
    """Return the report path for ``tag``."""
    return f"{prefix}-{tag}.txt"


def write_text_by_tag(df: DataFrame, prefix: str, tags: Iterable[str]) -> DataFrame:
    """Write ``(tag, text)`` rows as one report per tag and return the checkpointed DataFrame.

    Each of ``tags`` gets a report at ``<prefix>-<tag>.txt``, even if it is empty.
    """
    df = checkpoint_eagerly(df)
    tag_column, text_column = df.columns
    for tag in tags:
        lines_df = df.filter(df[tag_column] == tag).select(text_column)
        write_text(lines_df, tagged_path(prefix, tag))
    return df


def write_text_partitioned(df: DataFrame, path: str) -> None:
    """Write ``(tag, text)`` rows in one pass, partitioned as ``<path>/<column>=<tag>/``.

    Use this when the tags are not known in advance. Tags with no rows get no partition directory.
    """
    df.write.partitionBy(df.columns[0]).text(path)


def read_text_partitioned(
    spark: SparkSession, path: str, tag_column: str, text_column: str
) -> DataFrame:
    """Read the output of :func:`write_text_partitioned` using the given column names."""
    if not any(
        name.startswith(f"{tag_column}=") for name in storage.list_names(spark, path)
    ):
        return spark.createDataFrame([], f"{tag_column} string, {text_column} string")
    reader = spark.read.schema(f"{text_column} string, {tag_column} string")
    return reader.text(path, lineSep="\n").select(tag_column, text_column)


def write_file_list(files_df: DataFrame, path: str) -> None:
    """Write the list of skipped files and their skip reasons as JSON Lines."""
    files_df.write.json(path)
