"""Replay a stored table through a streaming job, to backfill its output or to test a change."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repocensus import storage
from repocensus.sinks.commits import CommitFolder
from repocensus.sources.tables import read_table, stream_table, table_path

BATCHES = 3
MIN_FILE_ROWS = 20_000


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[..., StreamingQuery],
    output: str,
    num_batches: int = BATCHES,
) -> None:
    """Stream all rows of a table, unchanged and in batches, to ``start_query(stream, output=...)``.

    Spark's micro-batches consist of whole files, so a table with enough files is streamed in place.
    A smaller one is first split into batches, which are staged under ``output`` and moved to the
    input folder one at a time. Either way, a rerun resumes where the previous call stopped and
    processes no row twice.
    """
    table = read_table(spark, data_dir, table_name)
    file_count = table.select("_metadata.file_path").distinct().count()
    if file_count >= num_batches:
        files_per_batch = math.ceil(file_count / num_batches)
        stream = stream_table(
            spark,
            table_path(data_dir, table_name),
            table_name,
            files_per_batch=files_per_batch,
        )
        start_query(stream, output=output).awaitTermination()
        return

    staging_folder = CommitFolder(spark, f"{output}/_replay")
    if not staging_folder.latest():
        with staging_folder.commit() as commit:
            _split_into_batches(table, num_batches, commit.path("waiting"))
            storage.make_folder(spark, commit.path("inbox"))
    pending_dir, input_dir = map(staging_folder.latest().path, ("waiting", "inbox"))
    for partition in (f"delivery={batch_index}" for batch_index in range(num_batches)):
        if storage.exists(spark, f"{pending_dir}/{partition}"):
            storage.rename(
                spark, f"{pending_dir}/{partition}", f"{input_dir}/{partition}"
            )
        if storage.exists(spark, f"{input_dir}/{partition}"):
            start_query(
                stream_table(spark, input_dir, table_name), output=output
            ).awaitTermination()


def _split_into_batches(table: DataFrame, num_batches: int, folder: str) -> None:
    """Write the rows, in stored order, to at most ``num_batches`` partition folders."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    row_index = F.col("_metadata.row_index")
    row_count, max_source_file_rows = table.select(
        F.count("*"), F.max(row_index) + 1
    ).first()
    # Aim for one file per core in each partition, so that its batch uses all cores.
    rows_per_file = max(row_count // (num_batches * parallelism), MIN_FILE_ROWS)
    batched_rows = table.withColumn(
        "delivery", F.floor(row_index * num_batches / max_source_file_rows)
    )
    batched_rows.write.partitionBy("delivery").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(folder)
