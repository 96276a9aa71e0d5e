"""Tests for decoding file contents, including deliberately corrupted inputs."""

import bz2
import gzip
import io
import random
import zipfile
import zlib
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repocensus.sources import decoding
from tests import plain
from tests.damage import COMPRESSORS, with_corrupt_second_member
from tests.support import as_bytes

BYTE_FRAGMENTS = [
    b"a",
    b"\n",
    b"\r",
    b"\xef\xbb\xbf",
    b"\xef",
    b"\xff",
    "é\x85\x0b库".encode(),
]
LINES = [
    f"{number} src/{random.Random(number).random()}.cs" for number in range(20_000)
]

content_strategy = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=20).map(b"".join)


def flatten_lines(text_blocks) -> list[str]:
    return [line for text in text_blocks for line in text.split("\n")]


def read(
    file_name: str, content: bytes, *, salvage: bool = False
) -> tuple[list[str], bool]:
    """Return the decoded lines and whether reading ended in an error."""
    text_blocks = []
    try:
        text_blocks.extend(
            decoding.read_file(io.BytesIO(content), file_name, salvage=salvage)
        )
    except decoding.READ_ERRORS:
        return flatten_lines(text_blocks), True
    return flatten_lines(text_blocks), False


def test_splits_lines_only_on_lf_crlf_and_cr():
    assert read("r", b"a\r\nb\rc\n\nd\x0b\x0ce") == (
        ["a", "b", "c", "", "d\x0b\x0ce"],
        False,
    )


@settings(database=None, max_examples=500)
@given(content_strategy, st.integers(1, 8))
def test_output_is_independent_of_block_size(content, block_bytes):
    with patch.object(decoding, "BLOCK_BYTES", block_bytes):
        assert read("r", content) == (plain.split_lines(content), False)
        assert read("r.deflate", zlib.compress(content)) == (
            plain.split_lines(content),
            False,
        )


@settings(database=None, max_examples=500)
@given(content_strategy, st.integers(1, 8), st.integers(1, 4))
def test_byte_ranges_read_each_line_exactly_once(content, range_bytes, search_bytes):
    with patch.object(decoding, "_LINE_SEARCH_BYTES", search_bytes):
        text_blocks = [
            text
            for start in range(0, len(content), range_bytes)
            for text in decoding.read_range(
                io.BytesIO(content), start, min(start + range_bytes, len(content))
            )
        ]
    assert flatten_lines(text_blocks) == plain.split_lines(content)


@pytest.mark.parametrize("suffix", decoding.COMPRESSION_SUFFIXES)
def test_members_are_concatenated_as_bytes_in_stored_order(suffix):
    members = [b"a\ncaf\xc3", b"", b"\xa9\r", b"\nb"]
    compress = COMPRESSORS.get(suffix)
    content = b"".join(map(compress, members)) if compress else plain.zip_of(*members)
    assert read(f"r{suffix}", content) == (["a", "café", "b"], False)


@pytest.mark.parametrize("suffix", decoding.COMPRESSION_SUFFIXES)
def test_empty_file_is_valid_and_truncated_files_fail(suffix):
    content = COMPRESSORS.get(suffix, plain.zip_of)(as_bytes(LINES[:5]))
    assert read(f"r{suffix}", b"") == ([], False)
    for size in range(1, len(content)):
        assert read(f"r{suffix}", content[:size]) == ([], True)
        recovered, failed = read(f"r{suffix}", content[:size], salvage=True)
        assert failed and recovered == LINES[: len(recovered)]


@pytest.mark.parametrize("suffix", decoding.COMPRESSION_SUFFIXES)
def test_salvage_recovers_leading_lines_of_truncated_file(suffix):
    compressors = {
        **COMPRESSORS,
        ".bz2": lambda content: bz2.compress(content, 1),
        ".zip": plain.zip_of,
    }
    content = compressors[suffix](as_bytes(LINES))
    recovered, failed = read(
        f"r{suffix}", content[: len(content) * 3 // 4], salvage=True
    )
    assert failed and len(recovered) > len(LINES) / 2
    assert recovered == LINES[: len(recovered)]


@pytest.mark.parametrize("suffix", decoding.COMPRESSION_SUFFIXES)
def test_salvage_does_not_return_corrupt_lines(suffix):
    content = bytearray(COMPRESSORS.get(suffix, plain.zip_of)(as_bytes(LINES)))
    content[len(content) // 2] ^= 0x10
    recovered, failed = read(f"r{suffix}", bytes(content), salvage=True)
    assert failed and recovered == LINES[: len(recovered)]


@pytest.mark.parametrize("held_bytes", [decoding.HELD_BYTES, 3])
@pytest.mark.parametrize("suffix", decoding.COMPRESSION_SUFFIXES)
def test_corrupt_member_fails_but_salvage_recovers_earlier_members(suffix, held_bytes):
    content = with_corrupt_second_member(suffix, b"one\ntwo\nthr", b"ee\nfour\nfive\n")
    with patch.object(decoding, "HELD_BYTES", held_bytes):
        assert read(f"r{suffix}", content) == ([], True)
        assert read(f"r{suffix}", content, salvage=True) == (["one", "two"], True)


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_bit_flip_in_later_member_causes_no_silent_data_loss(suffix):
    first = COMPRESSORS[suffix](b"one\ntwo\n")
    second = COMPRESSORS[suffix](b"three\nfour\nfive\n")
    for offset in range(len(second)):
        corrupted = (
            second[:offset] + bytes([second[offset] ^ 0x40]) + second[offset + 1 :]
        )
        recovered, failed = read(f"r{suffix}", first + corrupted, salvage=True)
        assert recovered[:2] == ["one", "two"]
        assert failed or recovered[2:] == ["three", "four", "five"]


@pytest.mark.parametrize("suffix", COMPRESSORS)
@pytest.mark.parametrize("junk", [b"x", b"trailing junk"])
def test_trailing_garbage_fails_but_salvage_recovers_last_member(suffix, junk):
    content = COMPRESSORS[suffix](b"pom.xml\rA.cs\r") + junk
    assert read(f"r{suffix}", content, salvage=True) == (["pom.xml", "A.cs"], True)


def test_gzip_allows_zero_padding_but_rejects_leading_zeros():
    assert read("r.gz", gzip.compress(b"a\n") + bytes(2000) + gzip.compress(b"b")) == (
        ["a", "b"],
        False,
    )
    assert read("r.gz", bytes(20)) == ([], True)


def test_salvage_recovers_leading_lines_of_truncated_stored_zip():
    content = plain.zip_of(
        b"pom.xml\n", b"one\ntwo\nthree\n", method=zipfile.ZIP_STORED
    )
    truncated = content[: content.index(b"three") + 2]
    assert read("r.zip", truncated, salvage=True) == (["pom.xml", "one", "two"], True)
    assert read("r.zip", truncated.replace(b"pom", b"bad"), salvage=True) == ([], True)


@pytest.mark.parametrize(
    ("held_bytes", "passes"), [(decoding.HELD_BYTES, 1), (1000, 2)]
)
def test_decompresses_once_unless_output_exceeds_buffer_limit(held_bytes, passes):
    with (
        patch.object(decoding, "HELD_BYTES", held_bytes),
        patch.object(
            zlib, "decompressobj", wraps=zlib.decompressobj
        ) as decompressobj_spy,
    ):
        assert read("r.gz", gzip.compress(as_bytes(LINES))) == (LINES, False)
    assert decompressobj_spy.call_count == passes
