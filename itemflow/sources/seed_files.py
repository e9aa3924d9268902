"""Read seed documents as ``(file_path, file_text)`` rows from a Parquet table or a folder of JSON files."""

import posixpath
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.seeds import HIDDEN_FILE, parse_put_requests
from itemflow.operators.validation import ValidationResult
from itemflow.plans.spread import spread
from itemflow.schemas import SEED_FILE_SCHEMA
from itemflow.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, list_hidden_paths
from itemflow.sources.tables import read_parquet

MATCH_ALL_GLOB = "*"


def _uri_to_path(uri: Column) -> Column:
    return F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def _decode_seed_files(files: DataFrame) -> DataFrame:
    # Invalid UTF-8 yields a null file_text, which the loader reports as a malformed file.
    return files.select(
        _uri_to_path(F.col("path")).alias("file_path"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("file_text"),
        F.lit(None).cast("string").alias("unread_because"),
    )


def _scan(spark: SparkSession, path: str, name_filter: str) -> DataFrame:
    return spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_filter
    )


def passed_over_files(
    spark: SparkSession, path: str, name_filter: str = MATCH_ALL_GLOB
) -> DataFrame:
    """Return a row for each empty or hidden file that Spark skips, so it can be reported.

    Hidden files, such as those whose names start with a dot or an underscore, are not loaded because
    such names mark incomplete uploads.
    """
    files = _scan(spark, path, name_filter)
    # Spark's file listing for the scan includes empty files.
    listed_files = spark.createDataFrame(
        pa.table({"value": pa.array(files.inputFiles(), pa.string())})
    )
    empty_files = (
        listed_files.select(
            _uri_to_path(
                F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
            ).alias("file_path")
        )
        .join(_decode_seed_files(files).select("file_path"), "file_path", "left_anti")
        .withColumn("file_text", F.lit(""))
    )
    hidden_uris = [
        uri
        for uri in list_hidden_paths(spark, path)
        if fnmatchcase(posixpath.basename(uri), name_filter)
    ]
    hidden_files = spark.createDataFrame(
        pa.table({"uri": pa.array(hidden_uris, pa.string())})
    ).select(
        _uri_to_path(F.col("uri")).alias("file_path"),
        F.lit(HIDDEN_FILE).alias("unread_because"),
    )
    return empty_files.unionByName(hidden_files, allowMissingColumns=True)


def read_seed_folder(
    spark: SparkSession, path: str, name_filter: str = MATCH_ALL_GLOB
) -> DataFrame:
    """Recursively read the files at ``path`` whose names match the ``name_filter`` glob, one row per file."""
    return _decode_seed_files(_scan(spark, path, name_filter)).unionByName(
        passed_over_files(spark, path, name_filter)
    )


def watch_seed_folder(
    spark: SparkSession, path: str, name_filter: str = MATCH_ALL_GLOB
) -> DataFrame:
    """Stream files as they arrive under ``path``, excluding those returned by :func:`passed_over_files`.

    Use ``SeedStream.watch`` to report the skipped files as well.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        pathGlobFilter=name_filter,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    return _decode_seed_files(reader.load(path, "binaryFile", schema))


def read_seed_files(
    spark: SparkSession, path: str, seed_format: str = "parquet"
) -> DataFrame:
    """Read seed documents stored as table rows (``'parquet'``) or as individual files (``'json'``)."""
    if seed_format == "parquet":
        return spread(read_parquet(spark, path, SEED_FILE_SCHEMA), "file_path")
    if seed_format == "json":
        return read_seed_folder(spark, path)
    raise ValueError(f"seed_format must be 'parquet' or 'json', not {seed_format!r}")


def load_put_requests(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    name_filter: str = MATCH_ALL_GLOB,
) -> ValidationResult:
    """Parse a seed file or folder into put requests and rejected records, for one table or all tables."""
    return parse_put_requests(read_seed_folder(spark, path, name_filter), table)
