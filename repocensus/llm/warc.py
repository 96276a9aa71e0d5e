"""Write, normalise and read web archives (WARC files).

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once, recompresses each record as a separate gzip member, and
writes the member offsets to a sidecar index. This gives any task random access to any record.

Files are written to a hidden temporary path and renamed on completion. Final names are the same
across task retries, so losing an executor leaves no partial or duplicate archives.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from repocensus import storage
from repocensus.distributed.skew import spread_join
from repocensus.llm.columns import null_to_empty
from repocensus.llm.warc_records import (
    Record,
    describe,
    parse_records,
    response,
    revisit,
)
from repocensus.scratch import staged
from repocensus.sources.file_systems import FileSystems

MAX_ARCHIVE_BYTES = 1 << 30
MAX_ARCHIVE_RECORDS = 50_000
INDEX_SUFFIX = ".idx"

_READ_BYTES = 2 << 20
_TASKS_PER_CORE = 4
_CORRUPTION_ERRORS = (gzip.BadGzipFile, zlib.error, EOFError, ValueError)

_METADATA_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "int64",
    "url": "string",
    "date": "string",
    "payload_bytes": "int64",
    "payload_digest": "string",
    "refers_to": "int64",
}
_CATALOG_SCHEMA = pa.schema({"archive": "string", **_METADATA_FIELDS})
_INDEX_SCHEMA = pa.schema(
    {"filename": "string", "offset": "int64", "length": "int64", **_METADATA_FIELDS}
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": "binary"})
_REPORT_SCHEMA = pa.schema(
    {"source": "string", "archive": "string", "records": "int64", "error": "string"}
)

Batches = Iterator[pa.RecordBatch]


def write_archives(
    pages: DataFrame, folder: str, *, records_per_archive: int = MAX_ARCHIVE_RECORDS
) -> DataFrame:
    """Write ``page_id, url, html`` as responses to single-stream gzip archives in a new ``folder``.

    Returns a catalog with the ``archive`` and metadata of each record. The payload is the UTF-8
    encoded html, or empty if null. A null url is written as ``about:blank`` and a null id is
    omitted. Rows are not deduplicated, other columns are ignored, and empty input writes no files.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    output = _OutputFolder(pages.sparkSession, folder)
    write = partial(
        _write_pages, output=output, date=date, max_records=records_per_archive
    )
    html = null_to_empty("html").cast("binary").alias("html")
    rows = pages.select(F.spark_partition_id().alias("task"), "page_id", "url", html)
    return staged(rows.mapInArrow(write, from_arrow_schema(_CATALOG_SCHEMA)))


def find_revisits(catalog: DataFrame, *, min_bytes: int = 0) -> DataFrame:
    """Return ``archive, record_id, original`` for responses with a duplicate payload.

    Among identical payloads of at least ``min_bytes``, the original is the record with the smallest
    ``page_id`` (nulls last), with ties broken by record id. ``catalog`` is the output of
    :func:`write_archives` or :func:`read_index`, so no payloads are shuffled.
    """
    responses = catalog.where(F.col("record_type") == "response")
    responses = responses.where(F.col("payload_bytes") >= min_bytes)
    dedup_keys = ["payload_digest", "payload_bytes"]
    sort_key = F.struct(
        F.isnull("page_id").alias("no_id"), "page_id", "record_id", "url", "date"
    )
    originals = responses.groupBy(*dedup_keys).agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    )
    return (
        spread_join(responses, staged(originals.where(F.col("n") > 1)), dedup_keys)
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("archive", "record_id", "original")
    )


def normalise_archives(
    archives: DataFrame,
    folder: str,
    *,
    revisits: DataFrame | None = None,
    level: int = 6,
) -> DataFrame:
    """Rewrite each distinct path in ``archive`` into a new ``folder``, one gzip member per record.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Records listed in
    ``revisits`` are written without their payload. Each output gets a sidecar JSON Lines index with
    one line per record.

    Returns ``source, archive, records, error`` per input. For a corrupt or missing input, ``error``
    is set and any complete records before the corruption are kept. Other storage errors fail the
    task.
    """
    spark = archives.sparkSession
    inputs = archives.select("archive").dropna().distinct()
    num_partitions = max(
        1, min(inputs.count(), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    if revisits is not None:
        revisit_list = F.collect_list(F.struct("record_id", "original")).alias(
            "revisits"
        )
        inputs = inputs.join(
            revisits.groupBy("archive").agg(revisit_list), "archive", "left"
        )
    rewrite = partial(
        _normalise_batches, output=_OutputFolder(spark, folder), level=level
    )
    partitioned = inputs.repartitionByRange(num_partitions, "archive")
    return staged(partitioned.mapInArrow(rewrite, from_arrow_schema(_REPORT_SCHEMA)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``archive, offset, length`` and the metadata of each record in a normalised folder."""
    folder = storage.qualify_path(spark, folder)
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    index = reader.json(folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
    return index.withColumn("archive", F.concat(F.lit(f"{folder}/"), "filename")).drop(
        "filename"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the metadata and ``payload`` of the records referenced by ``index``.

    Filter the index first to read a subset. All values come from the archives themselves. A revisit
    has a null ``payload``, but reports the size and digest of the original payload.
    """
    fetch = partial(_fetch_records, file_systems=FileSystems.of(index.sparkSession))
    locations = index.select("archive", "offset", "length")
    return locations.mapInArrow(fetch, from_arrow_schema(_RECORD_SCHEMA))


class _OutputFolder:
    """A new output directory in which tasks write temporary files and rename them on success."""

    def __init__(self, spark: SparkSession, path: str):
        storage.make_folder(spark, path)
        self.path = storage.qualify_path(spark, path)
        self.file_systems = FileSystems.of(spark)

    @contextmanager
    def create(self, filename: str) -> Iterator[pa.NativeFile]:
        file_system, root = self.file_systems.locate(self.path)
        temp_path = f"{root}/.writing-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, _READ_BYTES) as stream:
            yield stream
        file_system.move(temp_path, f"{root}/{filename}")


def _write_pages(
    batches: Batches, output: _OutputFolder, date: str, max_records: int
) -> Batches:
    pages = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for archive_number, first_page in enumerate(pages):
        filename = f"part-{first_page[0]:05d}-{archive_number:05d}.warc.gz"
        archive, catalog = f"{output.path}/{filename}", []
        with output.create(filename) as file, gzip.GzipFile(
            "", "wb", 1, file, mtime=0
        ) as stream:
            for position, (_, page_id, url, html) in enumerate(
                chain([first_page], pages)
            ):
                # Row order may change on task retry, so position alone cannot identify a record.
                record_key = f"{archive}#{position}-{page_id}-{zlib.crc32(html)}"
                record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
                record = response(record_id, date, page_id, url, html)
                stream.write(record.to_bytes())
                catalog.append({"archive": archive, **describe(record)})
                if len(catalog) >= max_records or file.tell() >= MAX_ARCHIVE_BYTES:
                    break
        yield pa.RecordBatch.from_pylist(catalog, _CATALOG_SCHEMA)


def _normalise_batches(batches: Batches, output: _OutputFolder, level: int) -> Batches:
    for batch in batches:
        for row_index in range(len(batch)):
            (input_row,) = batch.slice(row_index, 1).to_pylist()
            originals = {
                row["record_id"]: row["original"]
                for row in input_row.get("revisits") or []
            }
            report = _normalise_archive(input_row["archive"], originals, output, level)
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def _normalise_archive(
    source: str, originals: dict, output: _OutputFolder, level: int
) -> dict:
    filename = f"{hashlib.sha1(source.encode()).hexdigest()}.warc.gz"
    report = {"source": source, "archive": f"{output.path}/{filename}", "records": 0}
    # The index is renamed last, so it never references a missing archive.
    with output.create(filename + INDEX_SUFFIX) as index_file, output.create(
        filename
    ) as archive_file:
        try:
            for record in _stream_records(output.file_systems, source):
                if original := originals.get(record.get("WARC-Record-ID")):
                    record = revisit(record, original)
                member = gzip.compress(record.to_bytes(), level, mtime=0)
                location = {
                    "filename": filename,
                    "offset": archive_file.tell(),
                    "length": len(member),
                }
                index_file.write(
                    json.dumps(location | describe(record)).encode() + b"\n"
                )
                archive_file.write(member)
                report["records"] += 1
        except (FileNotFoundError, *_CORRUPTION_ERRORS) as error:
            report["error"] = f"{type(error).__name__}: {error}"
    return report


def _stream_records(file_systems: FileSystems, archive: str) -> Iterator[Record]:
    file_system, path = file_systems.locate(archive)
    with file_system.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, _READ_BYTES)
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        yield from parse_records(
            gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
        )


def _fetch_records(batches: Batches, file_systems: FileSystems) -> Batches:
    for batch in batches:
        locations = sorted(zip(*(column.to_pylist() for column in batch.columns)))
        for archive, archive_locations in groupby(locations, itemgetter(0)):
            file_system, path = file_systems.locate(archive)
            with file_system.open_input_file(path) as file:
                for _, chunk_locations in groupby(
                    archive_locations, lambda loc: loc[1] // _READ_BYTES
                ):
                    rows = _read_members(file, [loc[1:] for loc in chunk_locations])
                    yield pa.RecordBatch.from_pylist(list(rows), _RECORD_SCHEMA)


def _read_members(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[dict]:
    """Fetch nearby gzip members, given as ``(offset, length)`` pairs, in a single range read."""
    start, end = ranges[0][0], sum(ranges[-1])
    data = file.read_at(end - start, start)
    for offset, length in ranges:
        member = gzip.decompress(data[offset - start : offset - start + length])
        (record,) = parse_records(io.BytesIO(member))
        row = describe(record)
        yield row | {
            "payload": None if row["record_type"] == "revisit" else record.payload
        }
