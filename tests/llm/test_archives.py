"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
from datetime import datetime
from pathlib import Path

import pytest

from itemflow import llm
from itemflow.llm.archives.arc import CorruptSpan, read_arc
from itemflow.llm.archives.files import create_archive
from itemflow.llm.archives.warc import serialize_record, read_records
from tests.frames import collect_records, rows

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload containing non-text bytes and lines that resemble ARC and WARC record headers.
EDGE_CASE_PAYLOAD = (
    b"\nhttp://x/ 1.2.3.4 19990101000000 text/html 2\r\n\r\nWARC/1.1\r\n\xff\x00\n"
)


def build_archive_record(
    version, url, content, date="19961104142103", kind="text/html"
):
    v2_fields = " 200 fac069150613fe55 - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_filedesc_record(version):
    return build_archive_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 test\nURL ...\n".encode(),
        kind="text/plain",
    )


def test_parses_v1_and_v2_headers_and_delimits_records_by_length():
    v1_archive = (
        build_filedesc_record(1)
        + build_archive_record(
            1, "http://a/x y", EDGE_CASE_PAYLOAD, kind="text/html; charset=x"
        )
        + build_archive_record(1, "dns:a", b"")
    )
    v2_archive = build_filedesc_record(2) + build_archive_record(
        2, "http://b/", b"\n\n", date="199611041421"
    )
    records = list(read_arc(io.BytesIO(v1_archive + v2_archive)))
    assert [record.version for record in records] == [1, 1, 1, 2, 2]
    assert [records[index].content for index in (1, 2, 4)] == [
        EDGE_CASE_PAYLOAD,
        b"",
        b"\n\n",
    ]
    assert (records[1].fields["url"], records[1].fields["content_type"]) == (
        "http://a/x y",
        "text/html; charset=x",
    )
    assert (records[4].fields["checksum"], records[4].date) == (
        "fac069150613fe55",
        datetime(1996, 11, 4, 14, 21),
    )
    assert records[3].offset == len(v1_archive)


def test_reports_corrupt_records_and_continues_reading():
    chunks = [
        b"garbage\nmore\n",
        build_archive_record(1, "http://a/", b"ok"),
        build_archive_record(1, "http://b/", b"x", date="19961399000000"),
    ]
    stream = io.BytesIO(
        b"".join(
            [
                build_filedesc_record(1),
                *chunks,
                b"http://c/ 0 19960101 a/b 999999999999\nshort",
            ]
        )
    )
    actual = [
        record.reason if isinstance(record, CorruptSpan) else record.content
        for record in read_arc(stream)
    ]
    assert actual[1:] == ["bad header", b"ok", "bad date", "cut off"]


def test_parses_very_long_header_lines():
    url = "http://a/" + "x " * (9 << 20) + "y"
    content_type = "text/html; " + "0 19961104 " * 50_000 + "a=b"
    for version in (1, 2):
        _, record = read_arc(
            io.BytesIO(
                build_filedesc_record(version)
                + build_archive_record(version, url, b"ok", kind=content_type)
            )
        )
        assert (
            record.fields["url"] == url,
            record.fields["content_type"] == content_type,
            record.content,
        ) == (True, True, b"ok")


def test_output_is_byte_identical_regardless_of_input_directory(spark, tmp_path):
    outputs = []
    for name in ("here", "else where"):
        (tmp_path / name / "1999").mkdir(parents=True)
        (tmp_path / name / "1999" / "old.arc").write_bytes(
            build_filedesc_record(1)
            + 2 * build_archive_record(1, "http://a/", HTTP_HEAD)
        )
        llm.convert_arc_to_warc(
            spark, str(tmp_path / name), str(tmp_path / f"{name}.out")
        ).require_whole()
        outputs.append(
            {
                file.name: file.read_bytes()
                for file in (tmp_path / f"{name}.out").iterdir()
            }
        )
    assert outputs[0] == outputs[1] != {}


def test_prevents_header_injection_and_detects_block_corruption():
    serialized = gzip.decompress(
        serialize_record(
            {"WARC-Target-URI": "a\r\nWARC-Type: x", "Absent": None},
            EDGE_CASE_PAYLOAD,
            1,
        )
    )
    [(headers, block)] = read_records(io.BytesIO(serialized))
    assert (list(headers), block) == (
        ["warc-target-uri", "warc-block-digest", "content-length"],
        EDGE_CASE_PAYLOAD,
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(serialized.replace(b"\xff", b"\xfe"))))


def test_preserves_payloads_and_writes_large_duplicates_as_revisits_of_earliest_record(
    spark, tmp_path, out_dir
):
    large = EDGE_CASE_PAYLOAD.ljust(1000)
    small = EDGE_CASE_PAYLOAD.ljust(999)
    v1_records = [
        build_archive_record(1, "http://a/late", HTTP_HEAD + large, "20010101000000"),
        build_archive_record(1, "http://a/1", HTTP_HEAD + small),
    ]
    v1_records += [
        build_archive_record(1, "http://a/no body", HTTP_HEAD),
        build_archive_record(1, "ftp://a/file", large, kind="no-type"),
    ]
    v2_records = [build_archive_record(2, "http://b/", HTTP_HEAD + large)] * 2 + [
        build_archive_record(2, "http://b/2", HTTP_HEAD + small)
    ]
    input_dir = tmp_path / "old crawls %20"
    (input_dir / "later").mkdir(parents=True)
    (input_dir / "old.arc").write_bytes(
        b"".join([build_filedesc_record(1), *v1_records])
    )
    gzip_members = b"".join(map(gzip.compress, [build_filedesc_record(2), *v2_records]))
    (input_dir / "later" / "old.arc.gz").write_bytes(
        gzip_members + gzip.compress(v2_records[0])[:40]
    )

    files, rejects = conversion = llm.convert_arc_to_warc(
        spark, str(input_dir), out_dir
    )
    with pytest.raises(ValueError, match="bad compression"):
        conversion.require_whole()
    assert sorted(rows(files.select("n_records", "n_revisits"))) == [(4, 1), (5, 1)]
    assert rows(rejects.select("damage")) == [("bad compression",)]
    assert [file.name[-8:] for file in Path(out_dir).iterdir()] == [".warc.gz"] * 2
    records = collect_records(
        llm.read_warc(spark, out_dir).orderBy("target_uri", "record_type")
    )
    assert [row["record_type"] for row in records[:2]] == ["warcinfo"] * 2
    assert [
        (row["target_uri"], row["record_type"], row["payload"]) for row in records[2:]
    ] == [
        ("ftp://a/file", "resource", large),
        ("http://a/1", "response", small),
        ("http://a/late", "revisit", b""),
        ("http://a/no%20body", "response", b""),
        ("http://b/", "response", large),
        ("http://b/", "revisit", b""),
        ("http://b/2", "response", small),
    ]
    assert len({row["record_id"] for row in records}) == len(records)
    original = records[6]
    assert (original["date"], original["http_head"]) == (
        "1996-11-04T14:21:03Z",
        HTTP_HEAD,
    )
    assert {("warc-ip-address", "192.0.2.7"), ("arc-result-code", "200")} <= set(
        original["headers"]
    )
    for revisit in (records[4], records[7]):
        assert revisit["refers_to"] == original["record_id"]
        assert (revisit["payload_bytes"], revisit["payload_sha1"]) == (
            1000,
            hashlib.sha1(large).hexdigest(),
        )
    with pytest.raises(FileExistsError):
        llm.convert_arc_to_warc(spark, str(input_dir), out_dir)


def test_empty_input_and_failed_write_produce_no_records(spark, tmp_path, out_dir):
    (tmp_path / "none").mkdir()
    assert (
        rows(llm.convert_arc_to_warc(spark, str(tmp_path / "none"), out_dir).files)
        == []
    )
    with pytest.raises(OSError, match="power cut"), create_archive(
        f"{out_dir}/half.warc.gz"
    ) as stream:
        stream.write(b"WARC/1.1\r\n")
        raise OSError("power cut")
    assert rows(llm.read_warc(spark, out_dir)) == []


def test_reports_hidden_paths_as_rejects(spark, tmp_path, out_dir):
    for name in ("seen.arc", "_upload.arc", "1999/.part.arc", "_staging/old.arc"):
        file = tmp_path / "crawls" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            build_filedesc_record(1) + build_archive_record(1, "http://a/", HTTP_HEAD)
        )
    files, rejects = llm.convert_arc_to_warc(spark, str(tmp_path / "crawls"), out_dir)
    assert rows(files.select("n_records")) == [(2,)]
    assert sorted(
        (path.partition("/crawls/")[2], *rest) for path, *rest in rows(rejects)
    ) == [
        (name, 0, "hidden name")
        for name in ("1999/.part.arc", "_staging", "_upload.arc")
    ]
