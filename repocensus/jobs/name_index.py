"""Write and query the inverted index from file names to repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.operators.file_names import build_file_name_index
from repocensus.sinks.tables import write_table


def write_name_index(lines: DataFrame, output: str) -> DataFrame:
    """Write the index sorted by name within each file, so lookups benefit from data skipping."""
    return write_table(
        build_file_name_index(lines).sortWithinPartitions("file_name", "page_no"),
        output,
    )


def find_repos_by_file_name(
    spark: SparkSession, index_path: str, file_name: str
) -> DataFrame:
    """Return each ``repo_id`` that has a file named exactly ``file_name``, in any directory."""
    pages = spark.read.parquet(index_path).filter(F.col("file_name") == file_name)
    return pages.select(F.explode("repo_ids").alias("repo_id"))
