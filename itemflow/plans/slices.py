"""Helpers that split an ordered dataset into contiguous ranges (slices) for parallel processing."""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.functions.barrier import optimization_barrier

SLICES_PER_PARTITION = 32
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16
SAMPLE_SEED = 20_240_101

_MIN_BIGINT = -(2**63)


def get_slice_count(spark: SparkSession) -> int:
    """Return the target number of slices for an entire log.

    Using many slices per shuffle partition keeps the partitions balanced. The count is capped at
    ``MAX_SLICES``, which bounds all slice metadata that is collected or broadcast, regardless of
    data size.
    """
    return min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )


def get_slice_size(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per slice for a log with ``total_rows`` rows."""
    return max(1, math.ceil(total_rows / get_slice_count(spark)))


def sample_for_boundaries(df: DataFrame, rows_per_slice: int) -> tuple[DataFrame, int]:
    """Return a sample and a stride such that every stride-th row of the sorted sample is about one slice apart.

    The sample has at most about ``SAMPLES_PER_SLICE * MAX_SLICES`` rows and is only used to choose
    slice boundaries. The choice of boundaries does not affect results.
    """
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    return df.sample(stride / rows_per_slice, SAMPLE_SEED), stride


def estimate_slice_boundaries(
    sort_keys_df: DataFrame, rows_per_slice: int
) -> list[tuple]:
    """Return rows about one slice apart when sorted by all columns. The input must not contain nulls."""
    sample_df, stride = sample_for_boundaries(sort_keys_df, rows_per_slice)
    return sorted(zip(*sample_df.toArrow().to_pydict().values()))[stride - 1 :: stride]


def with_slice(
    df: DataFrame, sort_key: Column, boundaries: Column, max_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of values in the sorted array ``boundaries`` that are at most ``sort_key``.

    This is a binary search with one projection per step, so it stays within whole-stage codegen.
    """
    df = df.withColumn("_passed", F.lit(0))
    index = F.col("_passed")
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = index + (1 << bit)
        df = df.withColumn(
            "_passed",
            F.when(F.get(boundaries, candidate - 1) <= sort_key, candidate).otherwise(
                index
            ),
        )
    return df.withColumn("_slice", optimization_barrier(index)).drop("_passed")


def bigint_array(values: Iterable[int]) -> Column:
    """Build an array from one JSON literal that Catalyst constant-folds, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def slice_by_range(
    df: DataFrame, order_col: str, rows_per_slice: int
) -> tuple[DataFrame, int]:
    """Add ``_slice`` by ranges of a non-null bigint column, and return the result with the last slice ID."""
    boundaries = sorted(
        {
            boundary
            for (boundary,) in estimate_slice_boundaries(
                df.select(order_col), rows_per_slice
            )
        }
    )
    return with_slice(
        df, F.col(order_col), bigint_array(boundaries), max(len(boundaries), 1)
    ), len(boundaries)


def find_non_empty_ranges(
    df: DataFrame, value: Column, ranges: Mapping[int, tuple[int, int]]
) -> list[int]:
    """Return the keys of the inclusive ranges containing any row's ``value``. Collects at most two rows per range."""
    boundaries = sorted(
        {
            bound
            for low, high in ranges.values()
            for bound in (low, min(high + 1, -_MIN_BIGINT - 1))
        }
    )
    if not boundaries:
        return []
    sliced_df = with_slice(
        df.select(value.alias("_number")),
        F.col("_number"),
        bigint_array(boundaries),
        len(boundaries),
    )
    slice_mins = sorted(
        min_value
        for _, min_value in sliced_df.groupBy("_slice").agg(F.min("_number")).collect()
    )
    return [
        key
        for key, (low, high) in ranges.items()
        if bisect_left(slice_mins, low) < bisect_right(slice_mins, high)
    ]


def with_running_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Deduplicate a log, adding each row's occurrence count as ``copies`` and the running max of ``value_col``.

    ``order_col`` and ``value_col`` must be non-null bigint columns, and the maximum runs over the whole log.
    Each slice is one window partition, seeded with the maximum of all preceding slices.
    """
    sample_df, stride = sample_for_boundaries(
        df.select(order_col), get_slice_size(df.sparkSession, df.count())
    )
    strided_values = F.filter(
        F.sort_array(F.collect_list(order_col)),
        lambda _, index: (index + 1) % stride == 0,
    )
    boundaries = sample_df.agg(F.array_distinct(strided_values)).first()[0]
    sliced_df = with_slice(
        df, F.col(order_col), bigint_array(boundaries), max(len(boundaries), 1)
    )
    max_by_slice = dict(sliced_df.groupBy("_slice").agg(F.max(value_col)).collect())
    prefix_maxes = accumulate(
        (max_by_slice.get(i, _MIN_BIGINT) for i in range(len(boundaries))),
        max,
        initial=_MIN_BIGINT,
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.groupBy("_slice", *df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            output_col,
            F.greatest(
                F.max(value_col).over(window),
                F.get(bigint_array(prefix_maxes), "_slice"),
            ),
        )
        .drop("_slice")
    )
