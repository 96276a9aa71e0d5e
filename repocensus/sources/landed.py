"""Read files stored as table rows: ``source_path, modified_at, content``."""

import io
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.functions.globs import matches_glob
from repocensus.sources.decoding import read_file
from repocensus.sources.scans import scan


def select_landed(files_df: DataFrame, glob: str) -> DataFrame:
    """Filter to paths that match ``glob``. Raise if none do, since that usually means a typo."""
    matched_df = files_df.filter(matches_glob(F.col("source_path"), glob))
    if matched_df.isEmpty():
        raise FileNotFoundError(f"No file matches {glob}")
    return matched_df


def scan_landed(files_df: DataFrame, *, salvage: bool = False) -> DataFrame:
    """Decode ``files_df`` into a scan, treating null content as a missing file.

    Damaged files produce no lines unless ``salvage`` is set to recover their valid leading lines.
    """
    content_df = files_df.select("source_path", "modified_at", "content")
    whole_files_df = content_df.withColumn("range_start", F.lit(0).cast("bigint"))
    return scan(whole_files_df, partial(_read_content, salvage=salvage))


def _read_content(file: dict, salvage: bool) -> Iterator[str]:
    if file["content"] is None:
        raise FileNotFoundError(file["source_path"])
    return read_file(io.BytesIO(file["content"]), file["source_path"], salvage=salvage)
