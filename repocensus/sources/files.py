"""List and read files that match a glob.

There is one file per repository, named after it, so names like ``.github`` or ``a:b`` are valid.
Spark's file sources silently skip the former, fail on the latter, and hold the entire file listing
on the driver. This module lists files on executors and keeps the listing in a DataFrame.
"""

import io
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.functions import globs
from repocensus.functions.entries import any_of
from repocensus.scratch import checkpoint_eagerly
from repocensus.sources.decoding import COMPRESSION_SUFFIXES, read_file, read_range
from repocensus.sources.file_systems import FileSystems
from repocensus.sources.scans import require_readable, scan

TASK_BYTES = 128 << 20
# Files up to this size are fetched in one request. Larger uncompressed files are split into ranges.
RANGE_BYTES = 16 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10
_EXTRA_FOLDERS_PER_TASK = 100

_LISTING_SCHEMA = "source_path string, size_bytes bigint, modified_at timestamp_ntz"
_LISTING_TYPES = {
    "source_path": "string",
    "size_bytes": "int64",
    "modified_at": "timestamp[us]",
}


def match_files(
    spark: SparkSession, glob: str, *, allow_none: bool = False
) -> DataFrame:
    """Return ``source_path, size_bytes, modified_at`` for each file that matches ``glob``.

    Raises ``FileNotFoundError`` if nothing matches, unless ``allow_none`` is set.

    Each task lists a bounded number of directories and returns the unvisited ones, which are
    repartitioned for the next pass. A small tree takes one pass and a large one is listed in
    parallel. Every pass is checkpointed so a retried read sees the same files as its first attempt.
    """
    segments = glob.split("/")
    literal_segments = list(takewhile(globs.is_plain, segments[:-1]))
    root = (
        storage.qualify_path(spark, "/".join([*literal_segments, "."])).rstrip("/")
        + "/"
    )
    relative_glob = "/".join(segments[len(literal_segments) :])
    walk = partial(
        _walk_folders, file_systems=FileSystems.of(spark), root=root, glob=relative_glob
    )

    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("source_path")
    )
    is_folder = F.col("source_path").endswith("/")
    listing_dfs = []
    while not listing_dfs or not folders_df.isEmpty():
        listing_dfs.append(
            checkpoint_eagerly(folders_df.mapInArrow(walk, _LISTING_SCHEMA))
        )
        folders_df = listing_dfs[-1].filter(is_folder).select("source_path")
        folders_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "source_path"
        )

    files_df = reduce(DataFrame.union, listing_dfs).filter(~is_folder)
    if not allow_none and files_df.isEmpty():
        raise FileNotFoundError(f"No file matches {glob}")
    return files_df


def scan_files(
    spark: SparkSession,
    glob: str,
    *,
    salvage: bool = True,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Scan the files that match ``glob``, inferring compression from the file extension.

    ``salvage`` recovers the valid leading lines of damaged files.
    """
    return scan_matches(
        match_files(spark, glob), salvage=salvage, range_bytes=range_bytes
    )


def scan_matches(
    files_df: DataFrame, *, salvage: bool, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Scan the files listed by :func:`match_files`. See :func:`scan_files`.

    Small files and byte ranges of large uncompressed files are grouped into similarly sized tasks.
    """
    spark = files_df.sparkSession
    size = F.col("size_bytes")
    total_bytes = files_df.select(F.sum(size + _OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )

    is_compressed = any_of(
        F.col("source_path").endswith(suffix) for suffix in COMPRESSION_SUFFIXES
    )
    is_split = ~is_compressed & (size > range_bytes)
    max_offset = F.when(is_split, size - 1).otherwise(0)
    offsets = F.sequence(
        F.lit(0).cast("bigint"), max_offset, F.lit(range_bytes).cast("bigint")
    )
    ranges_df = (
        files_df.withColumn("range_start", F.explode(offsets))
        .withColumn(
            "range_end",
            F.when(is_split, F.least(F.col("range_start") + range_bytes, size)),
        )
        .repartition(num_partitions, "source_path", "range_start")
    )
    return scan(
        ranges_df,
        partial(_read_range, file_systems=FileSystems.of(spark), salvage=salvage),
    )


def read_text(spark: SparkSession, glob: str) -> DataFrame:
    """Read all matching files into a single ``line`` column, failing on any unreadable file."""
    return require_readable(scan_files(spark, glob, salvage=False)).select("line")


def _read_range(file: dict, file_systems: FileSystems, salvage: bool) -> Iterator[str]:
    file_system, path = file_systems.locate(file["source_path"])
    with file_system.open_input_file(path) as stream:
        if file["range_end"] is not None:
            yield from read_range(stream, file["range_start"], file["range_end"])
        elif file["size_bytes"] <= RANGE_BYTES:
            yield from read_file(io.BytesIO(stream.read()), path, salvage=salvage)
        else:
            yield from read_file(stream, path, salvage=salvage)


def _walk_folders(
    batches: Iterator[pa.RecordBatch], file_systems: FileSystems, root: str, glob: str
) -> Iterator[pa.RecordBatch]:
    """Yield matching files, followed by the directories that have not been listed yet."""
    matches_file = re.compile(re.escape(root) + globs.to_regex(glob)).fullmatch
    matches_folder = re.compile(re.escape(root) + globs.to_folder_regex(glob)).fullmatch
    for batch in batches:
        queue = deque(batch["source_path"].to_pylist())
        remaining_listings = len(queue) + _EXTRA_FOLDERS_PER_TASK
        while queue and remaining_listings:
            folder, remaining_listings = queue.popleft(), remaining_listings - 1
            children = dict(_list_children(file_systems, folder))
            queue.extend(
                path for path in children if path.endswith("/") and matches_folder(path)
            )
            files = {path: info for path, info in children.items() if info.is_file}
            yield _to_listing_batch(
                {
                    "source_path": path,
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                }
                for path, info in files.items()
                if matches_file(path)
            )
        yield _to_listing_batch({"source_path": folder} for folder in queue)


def _list_children(
    file_systems: FileSystems, folder: str
) -> Iterator[tuple[str, fs.FileInfo]]:
    file_system, path = file_systems.locate(folder)
    children = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    # Skip the .crc sidecar files that Hadoop writes next to local files; they are not input data.
    checksum_names = {f".{child.base_name}.crc" for child in children}
    for child in children:
        if child.type == fs.FileType.Directory:
            yield f"{folder}{child.base_name}/", child
        elif not (
            child.base_name in checksum_names and _is_checksum_file(file_system, child)
        ):
            yield f"{folder}{child.base_name}", child


def _is_checksum_file(file_system: fs.FileSystem, file: fs.FileInfo) -> bool:
    with file_system.open_input_file(file.path) as stream:
        return stream.read(4) == b"crc\0"


def _to_listing_batch(rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), pa.schema(_LISTING_TYPES))
