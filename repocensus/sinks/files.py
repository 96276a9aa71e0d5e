"""Extract files stored as table rows to a file system."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.sources.file_systems import FileSystems


def unpack_files(files_df: DataFrame, folder: str) -> str:
    """Write each row's ``content`` to ``<folder>/files/<source_path>`` and return that root.

    ``folder`` must not exist yet. Rows with null content are skipped, and a path that would escape
    the directory raises an error.
    """
    storage.make_folder(files_df.sparkSession, folder)
    folder = storage.qualify_path(files_df.sparkSession, folder)
    content_df = files_df.filter(F.col("content").isNotNull()).select(
        "source_path", "content"
    )
    write = partial(
        _write_files, file_systems=FileSystems.of(files_df.sparkSession), folder=folder
    )
    content_df.mapInArrow(write, "source_path string").count()
    return f"{folder}/files"


def _write_files(
    batches: Iterator[pa.RecordBatch], file_systems: FileSystems, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write to a temporary path, then rename, so failed or retried tasks leave no partial output."""
    file_system, root = file_systems.locate(folder)
    temp_path = f"{root}/writing-{uuid.uuid4().hex}"
    for batch in batches:
        for path, content in zip(batch["source_path"].to_pylist(), batch["content"]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"Not a plain relative path: {path}")
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            target_path = f"{root}/files/{path}"
            file_system.create_dir(posixpath.dirname(target_path))
            file_system.move(temp_path, target_path)
        yield batch.select(["source_path"])
