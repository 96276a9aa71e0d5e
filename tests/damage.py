"""Test helpers that build deliberately corrupted compressed files."""

import bz2
import gzip
import zlib

from tests.plain import zip_of

COMPRESSORS = {".gz": gzip.compress, ".bz2": bz2.compress, ".deflate": zlib.compress}


def with_corrupt_second_member(suffix: str, first: bytes, second: bytes) -> bytes:
    """Return a two-member compressed file with one byte flipped in the second member's checksum."""
    if suffix == ".zip":
        content = bytearray(zip_of(first, second))
        checksum_offset = content.rindex(b"PK\x01\x02") + 16
    else:
        first_member = COMPRESSORS[suffix](first)
        second_member = COMPRESSORS[suffix](second)
        content = bytearray(first_member + second_member)
        checksum_offset = {".gz": -8, ".bz2": len(first_member) + 10, ".deflate": -1}[
            suffix
        ]
    content[checksum_offset] ^= 0xFF
    return bytes(content)
