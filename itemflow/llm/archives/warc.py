"""Read and write WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from itemflow.llm.archives.files import list_files, map_files, open_archive, read_up_to

RECORD_FIELDS = (
    "path string, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_bytes long, payload_sha1 string, headers map<string, string>, http_head binary, payload binary"
)
# Extension header, needed because revisit records do not otherwise store their payload size.
PAYLOAD_LENGTH = "WARC-Payload-Length"

_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1F\x7F]")


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _sha1_hex(header_value: str) -> str | None:
    """Normalize a digest to hex, or return None if it is not SHA-1. Other writers may use hex or another algorithm."""
    algorithm, _, digest = header_value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line and headers) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = (
        blank_line.end() if (blank_line := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def serialize_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Headers set to None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    head = "\r\n".join(
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
    )
    return gzip.compress(
        f"WARC/1.1\r\n{head}\r\n\r\n".encode() + block + _RECORD_END,
        compression_level,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block, validating its length and block digest."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first_line[:60]!r}")
        headers, name = {}, ""
        while (
            line := stream.readline().decode(errors="backslashreplace").rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        block = read_up_to(stream, int(headers.get("content-length", 0)))
        digest_ok = _sha1_hex(headers.get("warc-block-digest", "")) in (
            None,
            hashlib.sha1(block).hexdigest(),
        )
        if stream.read(len(_RECORD_END)) != _RECORD_END or not digest_ok:
            raise ValueError(f"damaged WARC record {headers.get('warc-record-id')}")
        yield headers, block


def _read_warc_rows(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for headers, block in read_records(stream):
            http_head, payload = split_http(block)
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            if headers.get("warc-type") == "revisit":
                raw_size = headers.get(PAYLOAD_LENGTH.lower())
                size, digest = int(raw_size) if raw_size else None, _sha1_hex(
                    headers.get("warc-payload-digest", "")
                )
            yield {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "target_uri": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "payload_bytes": size,
                "payload_sha1": digest,
                "headers": headers,
                "http_head": http_head,
                "payload": payload,
            }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files under a folder, gzipped or not, as one row per record with the ``RECORD_FIELDS`` schema.

    For revisit records, ``payload`` is empty, and ``payload_bytes`` and ``payload_sha1`` describe the original payload.
    A corrupt file fails the read.
    """
    return map_files(list_files(spark, folder), _read_warc_rows, RECORD_FIELDS)
