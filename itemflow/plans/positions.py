"""Consecutive global row numbers, without the single task that ``row_number`` would use."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.plans.materialize import checkpoint_reliably

# Spark pads part numbers to five digits, so file names sort in write order only up to this many files.
MAX_ORDERED_FILES = 100_000


def repartition_by_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order``, capping the partition count so that output file names preserve the order."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    ):
        return df.repartitionByRange(MAX_ORDERED_FILES, *order)
    return df.repartitionByRange(*order)


def number_sorted_runs(
    df: DataFrame, run_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Add 1-based row numbers to data already in sorted runs, such as sorted partitions or file splits.

    Each task numbers its own rows, and each run is then offset by the row count of the preceding
    runs. Only one small row per run, that is per task or split, is collected and broadcast.
    The checkpoint ensures that the rows counted are the same as the rows returned.
    """
    indexed_df = checkpoint_reliably(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    run_stats = (
        indexed_df.groupBy(*run_cols)
        .agg(F.min("_row").alias("first"), F.count("*").alias("size"))
        .toArrow()
        .sort_by([(column, "ascending") for column in run_cols])
    )
    first_ids = run_stats["first"].to_numpy()
    row_counts = run_stats["size"].to_numpy()
    offsets = run_stats.select(run_cols).append_column(
        "_shift", pa.array(row_counts.cumsum() - row_counts - first_ids + 1)
    )
    return indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), list(run_cols)
    ).select((F.col("_row") + F.col("_shift")).alias(position_col), *df.columns)


def with_position(
    df: DataFrame, order: Sequence[Column], position_col: str
) -> DataFrame:
    """Sort by a total order and prepend the 1-based row number as ``position_col``.

    The result is in that order. The sort range-partitions on all order columns, including tie-breakers,
    so even a value shared by a third of the rows does not cause skew.
    """
    sorted_df = df.orderBy(*order).withColumn("_partition", F.spark_partition_id())
    return number_sorted_runs(sorted_df, ["_partition"], position_col).drop(
        "_partition"
    )
