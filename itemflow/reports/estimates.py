"""Approximate aggregations that use mergeable sketches to avoid shuffling every key or sorting every value."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.clock import local_day, micros_between
from itemflow.functions.status import status_class
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.measures import lead_columns
from itemflow.reports.timeline import EVENT_TIME_ORDER

WEEK_DAYS = 7
# 2**14 registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# Tracking this many keys per potential hot key bounds the count error at 1/7 of the hot-key threshold.
TRACKED_PER_HOT_KEY = 21
# Maximum number of keys that Spark's top-k sketch can track.
MAX_TRACKED_KEYS = 1_000_000
# Pre-merge the per-partition sketches across this many tasks to avoid a single-task bottleneck.
MERGE_FAN_IN = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_active_items(updates: DataFrame) -> DataFrame:
    """Estimate the number of distinct keys updated per local day and in its trailing 7-day window.

    A single scan builds daily HyperLogLog sketches, which are unioned for the weekly counts.
    """
    # Hash the keys because the sketch ignores empty strings, which are valid keys.
    daily_sketches = updates.groupBy(local_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("item_id"), DISTINCT_SKETCH_BITS).alias("keys"),
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.lit(list(range(WEEK_DAYS))))
        )
        .groupBy(F.date_add("day", "days_later").alias("local_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("delivered_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("keys"))).alias(
                "day_items"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("week_items"),
        )
        .where(F.col("delivered_rows").isNotNull())
    )


def estimate_hot_items(
    logs: Sequence[DataFrame], min_share: float = 0.0035
) -> DataFrame:
    """Find hot keys estimated to account for at least ``min_share`` of all log rows, including duplicates.

    A single scan builds a frequent-items sketch per task without shuffling keys. Falls back to exact
    counts when ``min_share`` is too small for the largest supported sketch.
    """
    hits = reduce(DataFrame.union, (log.select("item_id").dropna() for log in logs))
    sketch_size = math.ceil(TRACKED_PER_HOT_KEY / min_share)
    is_hot = F.col("estimated_hits") >= min_share * F.col("total_hits")
    if sketch_size > MAX_TRACKED_KEYS:
        counts = hits.groupBy("item_id").agg(F.count("*").alias("estimated_hits"))
        return counts.withColumn(
            "total_hits", F.lit(hits.count()).cast("bigint")
        ).where(is_hot)

    # Spark needs at least one sketch to combine, so add a null row (not counted) to handle empty logs.
    null_row = hits.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string")
    )
    top_k = math.ceil(2 / min_share)
    sketch_size_col = F.lit(sketch_size)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size_col
    )
    return (
        hits.union(null_row)
        .withColumn("merger", F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)))
        .groupBy("merger")
        .agg(
            F.count("item_id").alias("hits"),
            F.call_function(
                "approx_top_k_accumulate", F.col("item_id"), sketch_size_col
            ).alias("sketch"),
        )
        .agg(F.sum("hits").alias("total_hits"), merged_sketch.alias("sketch"))
        .select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
            ),
            "total_hits",
        )
        .toDF("item_id", "estimated_hits", "total_hits")
        .where(F.col("item_id").isNotNull() & is_hot)
    )


def estimate_recheck_quantiles(
    updates: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the time from an update to the next one for the same key, per status class."""
    wait_micros = micros_between(F.col("ts"), F.col("next.ts"))
    quantiles = F.percentile_approx(
        wait_micros, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    wait_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        KeyedLog.of(updates, order=EVENT_TIME_ORDER)
        .distinct()
        .scan(next=lead_columns("ts"))
        .rows()
        .where(F.col("next").isNotNull())
        .groupBy(status_class(F.col("status")).alias("status_class"))
        .agg(F.count("*").alias("wait_count"), quantiles.alias("quantiles"))
        .select(
            "status_class",
            "wait_count",
            F.explode(wait_by_percentile).alias("percent_point", "wait_micros"),
        )
        .select("status_class", "percent_point", "wait_count", "wait_micros")
    )
