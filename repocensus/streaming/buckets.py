"""Outputs hash-partitioned by log path, so a micro-batch reads only the buckets for its logs.

The bucket count must stay fixed for the lifetime of a stream. Set it well above the number of logs
that a micro-batch touches, or low if the full history is small.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.sinks.commits import Commit

BUCKETS = 16

_PREFIX = "bucket="


def log_bucket_id(buckets: int) -> Column:
    """Compute a row's bucket ID from the hash of its ``source_path``."""
    return F.pmod(F.xxhash64("source_path"), F.lit(buckets))


def write_buckets(commit: Commit, output: str, df: DataFrame, buckets: int) -> None:
    """Write ``df`` partitioned by bucket, rebalancing to limit file counts and split large buckets."""
    bucketed_df = df.withColumn("bucket", log_bucket_id(buckets)).hint(
        "rebalance", "bucket"
    )
    sorted_df = bucketed_df.sortWithinPartitions("bucket", "source_path")
    sorted_df.write.partitionBy("bucket").parquet(commit.path(output))


def list_bucket_folders(
    spark: SparkSession, commit: Commit, output: str
) -> dict[int, str]:
    """Map the ID of each non-empty bucket in ``commit`` to its partition directory."""
    names = storage.list_names(spark, commit.path(output))
    bucket_ids = [
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    ]
    return {
        bucket_id: f"{commit.path(output)}/{_PREFIX}{bucket_id}"
        for bucket_id in bucket_ids
    }


def read_buckets(
    spark: SparkSession,
    commits: Iterable[Commit],
    output: str,
    schema: str,
    bucket_ids: Collection[int] | None = None,
    *,
    newest_only: bool = False,
) -> DataFrame:
    """Read the given buckets (all by default) from ``commits``, which must be ordered oldest first.

    Use ``newest_only`` for outputs where each commit replaces the buckets that it writes.
    """
    bucket_folders = [
        (bucket_id, folder)
        for commit in commits
        for bucket_id, folder in list_bucket_folders(spark, commit, output).items()
        if bucket_ids is None or bucket_id in bucket_ids
    ]
    paths = (
        dict(bucket_folders).values()
        if newest_only
        else [path for _, path in bucket_folders]
    )
    df = spark.read.schema(schema).parquet(*paths)
    return df if paths else df.limit(0)
