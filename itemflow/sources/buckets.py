"""Parquet folders bucketed by key, so a join shuffles only the other side and reads only the matching buckets.

Spark gets bucketing metadata only from a catalog. Each folder therefore stores its bucket count in a marker and is
registered as an external table only while it is being written or opened. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.plans.pruning import (
    MAX_PUSHED_KEYS,
    build_key_pushdown_filter,
    collect_pushdown_keys,
)
from itemflow.sources.folders import (
    list_child_names,
    make_folder,
    qualify_path,
    require_path_absent,
    join_path,
)
from itemflow.sources.tables import read_parquet

_BUCKET_MARKER_PREFIX = "_buckets_"
_BUCKET_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)
# Spark appends the bucket ID to the stem of each file name.
_FILE_BUCKET_ID_SQL = (
    "CAST(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1) AS INT)"
)


class BucketedScan(NamedTuple):
    """A folder scan and its bucket count, which is 0 for plain Parquet."""

    rows: DataFrame
    count: int = 0

    def around(self, keys: DataFrame) -> tuple[DataFrame, Column]:
        """Return the scan pruned to the buckets for these distinct keys, and a pushdown filter for data skipping.

        Only a limited number of keys and the matching bucket IDs are collected to the driver.
        """
        bucketed_keys = keys.withColumn(
            "_bucket", F.pmod(F.hash(*keys.columns), F.lit(max(self.count, 1)))
        )
        pushdown_keys = collect_pushdown_keys(bucketed_keys)
        bucket_ids = {key["_bucket"] for key in pushdown_keys}
        if len(pushdown_keys) > MAX_PUSHED_KEYS and len(bucket_ids) < self.count:
            bucket_ids = {
                bucket_id
                for (bucket_id,) in bucketed_keys.select("_bucket").distinct().collect()
            }
        in_list = ", ".join(map(str, [-1, *bucket_ids]))
        pruned = (
            self.rows.where(f"{_FILE_BUCKET_ID_SQL} IN ({in_list})")
            if len(bucket_ids) < self.count
            else self.rows
        )
        return pruned, build_key_pushdown_filter(keys, pushdown_keys)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"itemflow_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def save_bucketed_table(
    df: DataFrame, table: str, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write an external catalog table to a new location, as one sorted file per bucket."""
    require_path_absent(df.sparkSession, path)
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    writer.saveAsTable(
        table,
        format="parquet",
        mode="errorifexists",
        path=qualify_path(df.sparkSession, path),
    )


def write_bucketed_folder(
    df: DataFrame, path: str, key: Sequence[str], at_least: int = 1
) -> None:
    """Write a new folder with one bucket per shuffle partition (minimum ``at_least``), capped at Spark's limit."""
    spark = df.sparkSession
    shuffle_partitions, max_buckets = (
        int(spark.conf.get(setting)) for setting in _BUCKET_SETTINGS
    )
    num_buckets = min(max(shuffle_partitions, at_least), max_buckets)
    with _temporary_table_name(spark) as name:
        save_bucketed_table(df, name, path, key, num_buckets)
    make_folder(spark, join_path(path, f"{_BUCKET_MARKER_PREFIX}{num_buckets}"))


def read_bucketed_folder(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> BucketedScan:
    """Scan a folder written by :func:`write_bucketed_folder`, falling back to plain Parquet if it has no marker."""
    marker = next(
        (
            name
            for name in list_child_names(spark, path)
            if name.startswith(_BUCKET_MARKER_PREFIX)
        ),
        None,
    )
    if marker is None:
        return BucketedScan(read_parquet(spark, path, schema))
    num_buckets = int(marker.removeprefix(_BUCKET_MARKER_PREFIX))
    bucket_spec = f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION ?",
            [qualify_path(spark, path)],
        )
        return BucketedScan(spark.table(name), num_buckets)
