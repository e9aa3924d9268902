"""Archive file I/O: list files with Spark and stream them in tasks from any file system PyArrow supports."""

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from itemflow.llm.support.frames import arrow_schema

GZIP_MAGIC = b"\x1f\x8b"
BUFFER_BYTES = 1 << 20
BATCH_ROWS, BATCH_BYTES = 2048, 8 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    file_system, path = _resolve_filesystem(uri)
    with io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


@contextmanager
def create_archive(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so a failed task exposes no partial output."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid preallocating memory for an untrusted header length."""
    chunks = []
    while length and (chunk := stream.read(min(length, BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each file in a folder, except empty files and those Spark treats as hidden."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )


def map_files(
    files: DataFrame, process_file: Callable[..., Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Call ``process_file`` with each row's columns as keyword arguments and emit its rows in bounded batches."""
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in process_file(**file_row):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row.values() if isinstance(value, bytes)
                )
                if len(rows) == BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(process_partition, schema_ddl)
