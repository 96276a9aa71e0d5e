"""Sequential pure-Python reference implementation of line and file parsing, for Spark tests."""

import bz2
import gzip
import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field

BEGIN = re.compile(r"\[INFO] rule: (\w*), entrypoints: (\d*)", re.ASCII)
ISSUES = re.compile(r"\[INFO] rule: (\w*), issues: (\d*)", re.ASCII)
DONE = re.compile(
    r"\[INFO] rule:[^\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]*done"
)


def entry(line: str) -> str:
    return re.search(r"[^ \t-\r]*\Z", line).group()


def extension(line: str) -> str | None:
    _, dot, suffix = entry(line)[1:].rpartition(".")
    return suffix if dot else None


def is_valid(digits: str) -> bool:
    return digits != "" and int(digits) < 2**31


@dataclass
class Block:
    begin_line: int
    end_line: int | None
    rule_id: str
    digits: dict[int, str] = field(default_factory=dict)

    @property
    def run(self) -> tuple:
        entry_points, *issues = map(int, self.digits.values())
        return self.rule_id, entry_points, issues[-1] if issues else 0


def blocks(lines: list) -> list[Block]:
    """Parse rule blocks, each spanning a begin line to the next done line or the end of the log."""

    def find_matches(pattern: re.Pattern) -> dict:
        matches = {
            line_no: pattern.search(line or "") for line_no, line in enumerate(lines, 1)
        }
        return {line_no: match for line_no, match in matches.items() if match}

    begins = find_matches(BEGIN)
    issues = find_matches(ISSUES)
    dones = find_matches(DONE)
    parsed_blocks, position = [], 0
    while begin := next((line_no for line_no in begins if line_no > position), None):
        end = next((line_no for line_no in dones if line_no > begin), None)
        position = end or len(lines)
        digits = {
            line_no: match[2]
            for line_no, match in issues.items()
            if begin < line_no <= position
        }
        parsed_blocks.append(
            Block(begin, end, begins[begin][1], {begin: begins[begin][2], **digits})
        )
    return parsed_blocks


def can_load(lines: list) -> bool:
    return all(
        is_valid(digits) for block in blocks(lines) for digits in block.digits.values()
    )


def runs(logs: dict[str, list]) -> list[tuple]:
    """Return (path, begin line, project, rule, entry points, issues) for each completed run."""
    return [
        (path, block.begin_line, path.rpartition("/")[2], *block.run)
        for path, lines in logs.items()
        for block in blocks(lines)
        if block.end_line
    ]


def unzip(content: bytes) -> bytes:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return b"".join(archive.read(member) for member in archive.infolist())


def unbzip(content: bytes) -> bytes:
    """Decompress bzip2 data. Unlike ``bz2.decompress``, raise if a later member is corrupt."""
    decompressor = bz2.BZ2Decompressor()
    decompressed = decompressor.decompress(content)
    if not decompressor.eof:
        raise EOFError
    return decompressed + (
        decompressor.unused_data and unbzip(decompressor.unused_data)
    )


def zip_of(*members: bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"member-{9 - index}", member)
    return buffer.getvalue()


def split_lines(content: bytes) -> list[str]:
    text = content.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}")
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def decode(path: str, content: bytes | None) -> tuple[str, list[str]]:
    """Return a file's status and decoded lines. Missing or corrupt files have no lines."""
    if content is None:
        return "missing", []
    decompressors = {
        "gz": gzip.decompress,
        "bz2": unbzip,
        "deflate": zlib.decompress,
        "zip": unzip,
    }
    try:
        return "sound", split_lines(
            content and decompressors.get(path.rpartition(".")[2], bytes)(content)
        )
    except (OSError, EOFError, ValueError, zlib.error, zipfile.BadZipFile):
        return "damaged", []
