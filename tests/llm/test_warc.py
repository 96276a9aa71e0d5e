"""Tests for WARC I/O. The pages and archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

from repocensus.llm import queries, warc
from tests.llm.corpus import (
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 6\r\n\r\nby: me\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\n"
    b"content-length: 37\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\xff\r\n\r\nWARC/1.0\r\n\r\n!\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def normalise(spark, folder: Path, archives: dict[str, bytes | None]):
    for name, content in archives.items():
        if content is not None:
            (folder / name).write_bytes(content)
    paths = table(
        spark, "archive string", [(f"file:{folder}/{name}",) for name in archives] * 2
    )
    return warc.normalise_archives(paths, f"{folder}/out").collect()


def round_trip(spark, folder: Path, pages, min_bytes: int = 0):
    pages_df = with_conflicting_columns(table(spark, "pages", pages)).coalesce(2)
    catalog = warc.write_archives(pages_df, f"{folder}/crawl", records_per_archive=2)
    revisits = warc.find_revisits(catalog, min_bytes=min_bytes)
    warc.normalise_archives(catalog, f"{folder}/out", revisits=revisits)
    return warc.read_records(warc.read_index(spark, f"{folder}/out"))


def test_splits_single_stream_into_one_indexed_gzip_member_per_record(spark, tmp_path):
    (report,) = normalise(
        spark, tmp_path, {"a.warc.gz": gzip.compress(b"".join(THIRD_PARTY_RECORDS))}
    )
    assert (report.records, report.error) == (3, None)
    archive, index = sorted((tmp_path / "out").iterdir())
    content = archive.read_bytes()
    index_entries = [json.loads(line) for line in index.read_text().splitlines()]
    members = [content[entry["offset"] :][: entry["length"]] for entry in index_entries]
    assert b"".join(members) == content
    assert [gzip.decompress(member) for member in members] == THIRD_PARTY_RECORDS

    response_index = warc.read_index(spark, f"{tmp_path}/out").filter(
        "record_type = 'response'"
    )
    assert_rows(
        warc.read_records(response_index).select("payload"),
        [(b"\xff\r\n\r\nWARC/1.0\r\n\r\n!",)],
    )


def test_reads_other_archive_layouts_and_reports_corrupt_or_missing_files(
    spark, tmp_path
):
    uncompressed = b"".join(THIRD_PARTY_RECORDS)
    archives = {
        "members": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        "plain": uncompressed,
        "empty": b"",
        "cut": gzip.compress(uncompressed[: uncompressed.index(b"200 OK")]),
        "junk": gzip.compress(uncompressed + b"junk\r\n"),
        "gone": None,
        "false length": uncompressed.replace(b": 37", b": " + b"9" * 30),
    }
    reports = normalise(spark, tmp_path, archives)
    actual = {Path(row.source).name: (row.records, bool(row.error)) for row in reports}
    expected = [
        (3, False),
        (3, False),
        (0, False),
        (1, True),
        (3, True),
        (0, True),
        (1, True),
    ]
    assert actual == dict(zip(archives, expected))


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path, salted):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_prose(1, 1000) * 100
    pages = [
        (9, "u", warc_like_text),
        (None, "u", warc_like_text),
        *[(3, "a b\r\nX: y", warc_like_text)] * 2,
    ]
    pages += [(5, None, None), (4, "u", ""), (-1, "u", long_text), (None, "u", "only")]
    records = round_trip(spark, tmp_path, pages).collect()
    expected = [
        (9, "revisit", 3, None),
        (None, "revisit", 3, None),
        (3, "revisit", 3, None),
        (3, "response", None, warc_like_text.encode()),
        (5, "revisit", 4, None),
        (4, "response", None, b""),
        (-1, "response", None, long_text.encode()),
        (None, "response", None, b"only"),
    ]
    assert_rows(
        [(r.page_id, r.record_type, r.refers_to, r.payload) for r in records], expected
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected_metadata = [
        (page_id, len(payload), digest(payload)) for page_id, payload in payloads
    ]
    assert_rows(
        [(r.page_id, r.payload_bytes, r.payload_digest) for r in records],
        expected_metadata,
    )
    assert {row.url for row in records} == {"u", "a%20b%0D%0AX:%20y", "about:blank"}


def test_does_not_deduplicate_payloads_below_min_bytes(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")]
    records = round_trip(spark, tmp_path, pages, min_bytes=3)
    assert_rows(
        records.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert_rows(round_trip(spark, tmp_path, []), [])


def test_round_trip_preserves_sample_pages(spark, corpus_dir):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(read_parquet_rows(corpus_dir, "pages")):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert_rows(queries.archived_pages(spark, corpus_dir), expected)
