"""Decompress and decode file contents into blocks of complete lines. Runs on executors.

Spark's text reader is not suitable here: it cannot read zip files or binary columns, and it does
not report which file was corrupt.
"""

import bz2
import codecs
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

BLOCK_BYTES = 1 << 20
# Maximum decompressed bytes buffered while verifying checksums. Larger files are decompressed twice.
HELD_BYTES = 64 << 20

# Exceptions raised by file systems and decompressors for unreadable data.
READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)

# Matches a zip local file header, allowing for the previous member's trailing data descriptor.
_ZIP_MEMBER = re.compile(rb".{0,24}?PK\x03\x04(.{26})", re.DOTALL)
_ZIP_ENCRYPTED, _ZIP_SIZES_FOLLOW = 1, 8
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INPUT_BYTES = 1 << 18
_PEEK_BYTES = 512
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_LINE_SEARCH_BYTES = 1 << 14

# Decompressed blocks, with a None sentinel after each member that passed its checksum.
DecompressedBlocks = Iterator[bytes | None]


def _read_uncompressed(stream: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: stream.read(BLOCK_BYTES), b"")


def _has_more(stream: BinaryIO, padding: bytes = b"") -> bool:
    """Skip any ``padding`` bytes and return whether the stream has more data."""
    while chunk := stream.read(_PEEK_BYTES):
        if remainder := chunk.lstrip(padding):
            stream.seek(-len(remainder), io.SEEK_CUR)
            return True
    return False


def _decompress_gzip(stream: BinaryIO) -> DecompressedBlocks:
    while stream.tell() == 0 or _has_more(stream, padding=b"\0"):
        yield from _inflate_member(stream, _GZIP_WBITS)
        yield None


def _decompress_deflate(stream: BinaryIO) -> DecompressedBlocks:
    while _has_more(stream):
        yield from _inflate_member(stream, zlib.MAX_WBITS)
        yield None


def _decompress_bzip2(stream: BinaryIO) -> DecompressedBlocks:
    """Decompress bzip2 without ``bz2.BZ2File``, which ignores corrupt later members as garbage."""
    while _has_more(stream):
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            data = stream.read(_INPUT_BYTES) if decompressor.needs_input else b""
            block = decompressor.decompress(data, BLOCK_BYTES)
            if not (data or block or decompressor.eof):
                raise EOFError("Compressed data ended before the end of the stream")
            yield block
        stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        yield None


def _inflate_member(stream: BinaryIO, window_bits: int) -> Iterator[bytes]:
    """Decompress one member, leaving ``stream`` positioned immediately after it."""
    decompressor = zlib.decompressobj(window_bits)
    while not decompressor.eof:
        data = decompressor.unconsumed_tail or stream.read(_INPUT_BYTES)
        block = decompressor.decompress(data, BLOCK_BYTES)
        if not (data or block or decompressor.eof):
            raise EOFError("Compressed data ended before the end of the stream")
        yield block
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _decompress_zip(stream: BinaryIO) -> DecompressedBlocks:
    try:
        archive = zipfile.ZipFile(stream)
    except zipfile.BadZipFile as error:
        yield from _recover_zip_members(stream)
        raise EOFError("The archive has no readable directory") from error
    with archive:
        for member in sorted(
            archive.infolist(), key=lambda member: member.header_offset
        ):
            try:
                with archive.open(member) as member_stream:
                    yield from _read_uncompressed(member_stream)
            except EOFError as error:
                raise zipfile.BadZipFile(f"{member.filename} is corrupt") from error
            yield None


def _recover_zip_members(stream: BinaryIO) -> DecompressedBlocks:
    """Recover members from local file headers, stopping when a member's end cannot be found."""
    stream.seek(0)
    while header := _ZIP_MEMBER.match(chunk := stream.read(64)):
        flags, method, expected_crc, size, *field_lengths = struct.unpack(
            "<2xHH4xII4xHH", header[1]
        )
        stream.seek(header.end() - len(chunk) + sum(field_lengths), io.SEEK_CUR)
        has_crc_and_size = not flags & _ZIP_SIZES_FOLLOW
        if flags & _ZIP_ENCRYPTED:
            return
        if method == zipfile.ZIP_DEFLATED:
            blocks = _inflate_member(stream, -zlib.MAX_WBITS)
        elif (
            method == zipfile.ZIP_STORED
            and has_crc_and_size
            and size < zipfile.ZIP64_LIMIT
        ):
            blocks = _read_stored_member(stream, size)
        else:
            return
        actual_crc = 0
        for block in blocks:
            actual_crc = zlib.crc32(block, actual_crc)
            yield block
        if has_crc_and_size and actual_crc != expected_crc:
            raise zipfile.BadZipFile("A member has the wrong checksum")
        yield None


def _read_stored_member(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        if not (block := stream.read(min(size, BLOCK_BYTES))):
            raise EOFError("The archive ends inside a member")
        size -= len(block)
        yield block


_DECOMPRESSORS = {
    ".gz": _decompress_gzip,
    ".bz2": _decompress_bzip2,
    ".deflate": _decompress_deflate,
    ".zip": _decompress_zip,
}
COMPRESSION_SUFFIXES = tuple(_DECOMPRESSORS)


def read_file(stream: BinaryIO, name: str, *, salvage: bool) -> Iterator[str]:
    """Read a whole file as blocks of lines, inferring the compression codec from ``name``.

    A compressed file is fully verified before any line is yielded, because corrupt data can
    decompress to incorrect text long before a checksum fails. With ``salvage``, the valid leading
    lines of a damaged file are yielded before the error is raised: those of every member that
    passed its checksum or, if the file is only truncated, all lines up to the truncation point.
    """
    if not name.endswith(COMPRESSION_SUFFIXES) or not _has_more(stream):
        return _decode_complete_lines(_read_uncompressed(stream))

    def decompress() -> DecompressedBlocks:
        stream.seek(0)
        return _DECOMPRESSORS[name[name.rindex(".") :]](stream)

    return _decode_complete_lines(_read_verified_blocks(decompress, salvage))


def _read_verified_blocks(
    decompress: Callable[[], DecompressedBlocks], salvage: bool
) -> Iterator[bytes]:
    buffered = []
    total_bytes = 0
    valid_bytes = 0
    read_error = None
    try:
        for block in decompress():
            if block is None:
                valid_bytes = total_bytes
            elif (total_bytes := total_bytes + len(block)) <= HELD_BYTES:
                buffered.append(block)
    except READ_ERRORS as error:
        if not salvage:
            raise
        read_error = error
        if isinstance(error, EOFError):
            valid_bytes = total_bytes

    blocks = filter(None, buffered if valid_bytes <= HELD_BYTES else decompress())
    block = b""
    while valid_bytes:
        block = next(blocks)
        valid_bytes -= len(block)
        yield block
    if read_error:
        # Flush a line ending in CR, which the decoder would otherwise buffer as a possible CRLF.
        yield b"\n" if block.endswith(b"\r") else b""
        raise read_error


def read_range(stream: BinaryIO, start: int, end: int) -> Iterator[str]:
    """Read the lines of an uncompressed file that start in the byte range ``[start, end)``."""
    start, end = _next_line_start(stream, start), _next_line_start(stream, end)
    stream.seek(start)
    blocks = (
        stream.read(min(BLOCK_BYTES, end - pos))
        for pos in range(start, end, BLOCK_BYTES)
    )
    return _decode_complete_lines(blocks, at_file_start=start == 0)


def _next_line_start(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first line start at or after ``offset``, or of EOF."""
    while offset:
        stream.seek(offset - 1)
        chunk = stream.read(_LINE_SEARCH_BYTES + 1)
        if line_end := _LINE_END.search(chunk):
            return offset - 1 + line_end.end()
        if len(chunk) <= _LINE_SEARCH_BYTES:
            return offset - 1 + len(chunk)
        offset += _LINE_SEARCH_BYTES
    return 0


def _decode_complete_lines(
    blocks: Iterable[bytes], *, at_file_start: bool = True
) -> Iterator[str]:
    """Decode UTF-8 blocks into strings of one or more complete, LF-separated lines."""
    utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    decoder = io.IncrementalNewlineDecoder(utf8_decoder, translate=True)
    partial_line = ""
    for block in blocks:
        text = decoder.decode(block)
        if at_file_start and text:
            text = text.removeprefix("\N{BYTE ORDER MARK}")
            at_file_start = False
        complete_lines, line_end, remainder = text.rpartition("\n")
        if line_end:
            yield partial_line + complete_lines
            partial_line = ""
        partial_line += remainder
    if final_text := partial_line + decoder.decode(b"", final=True):
        yield final_text.removesuffix("\n")
