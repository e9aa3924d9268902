"""Reader for ARC versions 1 and 2 (Burner and Kahle, "Arc file format", 1996).

A record is a header line followed by the number of bytes it declares. The first record, ``filedesc://...``,
describes the file. Its content starts with the version number, which determines the fields of later headers.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

from itemflow.llm.archives.files import read_up_to

FILEDESC_PREFIX = "filedesc:"

# A header line has a URL, an IP address, a date, a content type and version-specific trailing fields. Old crawlers
# left spaces in URLs and content types, and truncated dates.
_ADDRESS_AND_DATE = re.compile(
    r" (?P<ip_address>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) ", re.ASCII
)
_V2_EXTRA_FIELDS = r"(?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+)"
_TRAILING_FIELD_PATTERNS = {
    1: re.compile(r"(?P<length>\d{1,18})\r?\n", re.ASCII),
    2: re.compile(rf"{_V2_EXTRA_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
}


@dataclass(frozen=True)
class ArcRecord:
    """A record at ``offset`` in the decompressed file, with its header ``fields`` and its ``date`` in UTC.

    ``archive`` is the preceding ``filedesc`` header line, which gives the file's name and date regardless of its path.
    """

    archive: str
    offset: int
    version: int
    fields: dict[str, str]
    date: datetime
    content: bytes


@dataclass(frozen=True)
class CorruptSpan:
    """A byte range starting at ``offset`` that could not be parsed as a record."""

    offset: int
    reason: str


def _parse_header(line: str, version: int) -> dict[str, str] | None:
    """Parse a header line of any length, or return None if malformed. Parsing from both ends takes linear time."""
    prefix, *trailing_fields = line.rsplit(
        " ", _TRAILING_FIELD_PATTERNS[version].groups
    )
    middle = _ADDRESS_AND_DATE.search(prefix)
    tail = _TRAILING_FIELD_PATTERNS[version].fullmatch(" ".join(trailing_fields))
    if not (middle and tail) or prefix[0].isspace():
        return None
    free_text_fields = {
        "url": prefix[: middle.start()],
        "content_type": prefix[middle.end() :],
    }
    return free_text_fields | middle.groupdict() | tail.groupdict()


def _parse_date(digits: str) -> datetime | None:
    digits = digits.ljust(14, "0")
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSpan]:
    """Yield the records and corrupt spans of one ARC file or several concatenated files.

    After a malformed header, parsing resumes at the next valid header line.
    """
    archive = ""
    version = 1
    offset = 0
    in_corrupt_span = False
    try:
        while line := stream.readline():
            start, offset, text = (
                offset,
                offset + len(line),
                line.decode(errors="backslashreplace"),
            )
            is_filedesc = text.startswith(FILEDESC_PREFIX)
            if is_filedesc:
                archive, version = text, 2 if _parse_header(text, 2) else 1
            header = _parse_header(text, version)
            if header is None:
                if line.strip() and not in_corrupt_span:
                    in_corrupt_span = True
                    yield CorruptSpan(start, "bad header")
                continue
            content, in_corrupt_span = read_up_to(stream, int(header["length"])), False
            offset += len(content)
            if is_filedesc and content[:2] in (b"1 ", b"2 "):
                version = int(content[:1])
            if len(content) < int(header["length"]):
                yield CorruptSpan(start, "cut off")
            elif (date := _parse_date(header["date"])) is None:
                yield CorruptSpan(start, "bad date")
            else:
                yield ArcRecord(archive, start, version, header, date, content)
    except (EOFError, BadGzipFile, zlib.error):
        yield CorruptSpan(offset, "bad compression")
