"""Parquet table sink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    codec: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
