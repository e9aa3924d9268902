"""Feed health reports: redelivered and late updates, and callers that exceed their usage plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.clock import MINUTE, SECOND, epoch_micros, floor_to, local_day
from itemflow.operators.throttling import MONTHLY_QUOTA, RATE_LIMIT
from itemflow.plans.slices import with_running_max


def compute_update_log_health(
    items: DataFrame, updates: DataFrame, late_micros: int = 10 * MINUTE
) -> DataFrame:
    """Count delivered, distinct, unmatched and late updates per local day.

    An update's lag is how far its event time trails the maximum event time seen up to its arrival.
    Updates are aggregated to one row per key and day before the join with ``items``.
    """
    event_times = updates.select(
        "seq",
        "item_id",
        local_day(F.col("ts")).alias("local_day"),
        epoch_micros(F.col("ts")).alias("micros"),
    )
    lag_micros = F.col("newest_micros") - F.col("micros")
    return (
        with_running_max(event_times, "seq", "micros", "newest_micros")
        .groupBy("item_id", "local_day")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("updates"),
            F.count_if(lag_micros > late_micros).alias("late"),
            F.max(lag_micros).alias("lag"),
        )
        .join(
            items.select("item_id", F.lit(True).alias("is_stored")), "item_id", "left"
        )
        .groupBy("local_day")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            F.sum("updates").alias("update_count"),
            F.sum(F.when(F.col("is_stored"), 0).otherwise(F.col("updates"))).alias(
                "unmatched_count"
            ),
            F.sum("late").alias("late_count"),
            F.max("lag").alias("max_lag_micros"),
        )
    )


def audit_usage_plan(
    requests: DataFrame, quota: int = MONTHLY_QUOTA, rate_limit: int = RATE_LIMIT
) -> DataFrame:
    """Count requests over the quota and seconds over the rate limit, per caller and UTC month."""
    return (
        requests.select(
            "seq", "caller_id", floor_to(F.col("ts"), SECOND).alias("second")
        )
        .groupBy("caller_id", "second")
        .agg(F.count_distinct("seq").alias("requests"))
        .groupBy(
            "caller_id",
            F.trunc(F.col("second").cast("date"), "month").alias("month_start"),
        )
        .agg(
            F.sum("requests").alias("request_count"),
            F.greatest(F.sum("requests") - quota, F.lit(0)).alias("over_quota"),
            F.max("requests").alias("peak_per_second"),
            F.count_if(F.col("requests") > rate_limit).alias("seconds_over_rate"),
        )
    )
