"""JSON Lines partitioned by day, where each partition can be overwritten independently.

An export is written to a staging folder and then swapped in, so a failed Spark job leaves every partition
unchanged. Replaced partitions are retained, hidden from readers, for rollback or later expiry::

    local_day=2024-01-09/part-....json
    _exports/ID/replaced/local_day=2024-01-09/part-....json
"""

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemflow.sources.folders import list_child_names, make_folder, move, join_path
from itemflow.sources.json_lines import json_reader

_DAY_PARTITION_PREFIX = "local_day="


def write_daily_partitions(df: DataFrame, path: str, day: date | None = None) -> None:
    """Export rows partitioned by ``local_day``, for all days or only for ``day``.

    Each exported partition is fully overwritten, and is left empty if that day has no rows.
    """
    spark = df.sparkSession
    export_path = join_path(
        path,
        "_exports",
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )
    staging_path = join_path(export_path, "staged")
    export_df = (
        df
        if day is None
        else df.where(F.col("local_day") == F.lit(day.isoformat()).cast("date"))
    )
    # Rebalancing gives each task a few whole days and splits skewed days across tasks.
    export_df.hint("rebalance", "local_day").write.partitionBy("local_day").json(
        staging_path, ignoreNullFields=False
    )

    existing, staged = (
        {
            name
            for name in list_child_names(spark, root)
            if name.startswith(_DAY_PARTITION_PREFIX)
        }
        for root in (path, staging_path)
    )
    for name in (
        sorted(existing | staged) if day is None else [f"{_DAY_PARTITION_PREFIX}{day}"]
    ):
        if name in existing:
            move(spark, join_path(path, name), join_path(export_path, "replaced", name))
        if name in staged:
            move(spark, join_path(staging_path, name), join_path(path, name))
        else:
            make_folder(spark, join_path(path, name))


def read_daily_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest export of every day. Filters on ``local_day`` use partition pruning."""
    return (
        json_reader(spark, schema).load(path).select(*StructType.fromDDL(schema).names)
    )
