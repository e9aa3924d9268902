"""Convert legacy ARC files to WARC, deduplicating large payloads.

Files are streamed twice so that payloads are never shuffled. The first pass catalogs each record with its digest,
Spark picks the original among duplicate payloads, and the second pass writes one WARC file per ARC file. Generated
values are derived from the content, so a retried task writes identical bytes regardless of the archives' location.
"""

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.archives.arc import FILEDESC_PREFIX, ArcRecord, CorruptSpan, read_arc
from itemflow.llm.archives.files import (
    create_archive,
    list_files,
    map_files,
    open_archive,
)
from itemflow.llm.archives.warc import (
    PAYLOAD_LENGTH,
    serialize_record,
    format_sha1_digest,
    split_http,
)
from itemflow.plans.materialize import saved
from itemflow.sources.folders import (
    list_hidden_paths,
    make_folder,
    qualify_path,
    require_path_absent,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps ARC version 2 header fields that have no WARC equivalent to extension headers.
ARC_TO_WARC_HEADERS = {
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}

_CATALOG_FIELDS = (
    "path string, offset long, damage string, record_id string, record_type string, url string, date string, "
    "payload_bytes long, digest string"
)
_FILE_FIELDS = "arc_path string, warc_path string, n_records long, n_revisits long"


class ConversionResult(NamedTuple):
    """A per-file summary (``arc_path``, ``warc_path``, ``n_records``, ``n_revisits``) and the rejected input."""

    files: DataFrame
    rejects: DataFrame

    def require_whole(self) -> None:
        """Raise ``ValueError`` if any input was skipped."""
        if (reject := self.rejects.first()) is not None:
            raise ValueError(
                f"{reject['path']} was not converted whole: {reject['damage']} at {reject['offset']}"
            )


def _warc_name(arc_path: str, arc_folder: str) -> str:
    """Build the WARC file name, adding a hash of the relative path to avoid collisions across subfolders."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(arc_path), count=1)
    return f"{stem}-{hashlib.sha1(arc_path.removeprefix(arc_folder).encode()).hexdigest()[:16]}.warc.gz"


def _record_id(record: ArcRecord, http_head: bytes, payload_digest: str) -> str:
    """Derive a deterministic ID from the archive's ``filedesc`` line and the record's offset, fields and content."""
    identity = [
        record.archive,
        record.offset,
        record.fields,
        http_head.hex(),
        payload_digest,
    ]
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(identity, sort_keys=True)).urn}>"
    )


def build_warc_headers(
    record: ArcRecord, warc_name: str | None = None
) -> dict[str, object]:
    """Build the equivalent WARC headers for an ARC record."""
    fields, (http_head, payload) = record.fields, split_http(record.content)
    digest = format_sha1_digest(payload)
    headers = {
        "WARC-Record-ID": _record_id(record, http_head, digest),
        "WARC-Date": f"{record.date.isoformat()}Z",
    }
    if fields["url"].startswith(FILEDESC_PREFIX):
        return {
            "WARC-Type": "warcinfo",
            **headers,
            "WARC-Filename": warc_name,
            "Content-Type": "text/plain",
        }
    content_type = (
        fields["content_type"]
        if "/" in fields["content_type"]
        else "application/octet-stream"
    )
    return {
        "WARC-Type": "response" if http_head else "resource",
        **headers,
        "WARC-Target-URI": fields["url"].replace(" ", "%20"),
        "WARC-IP-Address": (
            None
            if fields["ip_address"] in ("-", "0", "0.0.0.0")
            else fields["ip_address"]
        ),
        "WARC-Payload-Digest": digest,
        PAYLOAD_LENGTH: len(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_head else content_type
        ),
        **{
            name: fields[field]
            for field, name in ARC_TO_WARC_HEADERS.items()
            if fields.get(field, "-") != "-"
        },
    }


def _read_catalog_rows(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record in read_arc(stream):
            if isinstance(record, CorruptSpan):
                yield {"path": path, "offset": record.offset, "damage": record.reason}
                continue
            headers = build_warc_headers(record)
            yield {
                "path": path,
                "offset": record.offset,
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "url": headers.get("WARC-Target-URI"),
                "date": headers["WARC-Date"],
                "payload_bytes": headers.get(PAYLOAD_LENGTH),
                "digest": headers.get("WARC-Payload-Digest"),
            }


def _revisits_by_file(
    catalog: DataFrame, min_bytes: int, precedence: Column | str
) -> DataFrame:
    responses = catalog.where(
        (F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes)
    )
    original = F.min_by(
        F.struct("record_id", "url", "date"), F.struct(precedence, "path", "offset")
    )
    originals = responses.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    # Materialize to a scratch table: AQE only splits a skewed digest when both join sides are plain shuffles.
    revisits = responses.join(
        saved(originals.where("copies > 1"), "originals"), "digest"
    )
    revisits = revisits.where("record_id != original.record_id")
    return revisits.groupBy("path").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )


def _convert_file(
    arc_path: str, warc_path: str, originals: dict[int, dict], compression_level: int
) -> int:
    n_records = 0
    with open_archive(arc_path) as source, create_archive(warc_path) as target:
        for record in read_arc(source):
            if isinstance(record, CorruptSpan):
                continue
            headers, block = (
                build_warc_headers(record, posixpath.basename(warc_path)),
                record.content,
            )
            if original := originals.get(record.offset):
                block = split_http(block)[0]
                headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["url"],
                    "WARC-Refers-To-Date": original["date"],
                    "WARC-Truncated": "length",
                }
            target.write(serialize_record(headers, block, compression_level))
            n_records += 1
    return n_records


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | str = "date",
    compression_level: int = 1,
) -> ConversionResult:
    """Convert all ARC files under a folder, gzipped or not, into a new folder of ``.warc.gz`` files.

    ``filedesc`` records become ``warcinfo``, HTTP responses become ``response`` and all others become ``resource``.
    Among responses with identical payloads of at least ``min_revisit_bytes``, the one with the lowest ``precedence``
    (an expression over ``url`` and ``date``) keeps its payload and the rest become ``revisit`` records. Ties are
    broken by path, then offset. Empty payloads and duplicate records get no special handling. Record IDs do not
    depend on the file path, so a copy of an entire archive produces the same IDs.

    Corrupt input never fails the job: ``rejects`` lists the ``path``, ``offset`` and ``damage`` of everything skipped.
    This includes files and folders whose names start with ``.`` or ``_``, which mark incomplete uploads. A zero-byte
    file has no records and produces no WARC file, and an empty input folder produces an empty output folder.
    """
    require_path_absent(spark, warc_folder)
    files = list_files(spark, arc_folder)
    catalog = saved(
        map_files(files, _read_catalog_rows, _CATALOG_FIELDS), "arc-catalog"
    )
    make_folder(spark, warc_folder)
    arc_folder, warc_folder = qualify_path(spark, arc_folder), qualify_path(
        spark, warc_folder
    )

    def convert(path: str, revisits: list[dict] | None) -> Iterator[dict]:
        warc_path = posixpath.join(warc_folder, _warc_name(path, arc_folder))
        originals = {
            revisit["offset"]: revisit["original"] for revisit in revisits or ()
        }
        n_records = _convert_file(path, warc_path, originals, compression_level)
        yield {
            "arc_path": path,
            "warc_path": warc_path,
            "n_records": n_records,
            "n_revisits": len(originals),
        }

    # Each row is small but triggers a full file conversion, so repartition to match the file scan's parallelism.
    files_to_convert = files.join(
        _revisits_by_file(catalog, min_revisit_bytes, precedence), "path", "left"
    )
    files_to_convert = files_to_convert.repartition(
        max(files.rdd.getNumPartitions(), 1)
    )
    corrupt_spans = catalog.where(F.col("damage").isNotNull()).select(
        "path", "offset", "damage"
    )
    hidden_path_rows = [
        (path, 0, "hidden name") for path in list_hidden_paths(spark, arc_folder)
    ]
    rejects = corrupt_spans.union(
        spark.createDataFrame(hidden_path_rows, corrupt_spans.schema)
    )
    return ConversionResult(
        saved(map_files(files_to_convert, convert, _FILE_FIELDS), "warc-files"), rejects
    )
