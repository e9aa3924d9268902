"""Item counts per status, by name, creation month and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.clock import local_day, extract_year_month
from itemflow.functions.status import STATUS_CLASSES, UNDETERMINED, status_class
from itemflow.operators.mutations import with_latest_update


def count_statuses_by_name(items: DataFrame) -> DataFrame:
    """Count items per name and status class, with a grand total and the fault rate among normal and faulty items."""
    class_col = status_class(F.col("status"))
    counts_by_name = items.groupBy("name").agg(
        F.count("*").alias("item_count"),
        *(
            F.count_if(class_col == name).alias(f"{name}_count")
            for name in STATUS_CLASSES
        ),
    )
    count_columns = counts_by_name.columns[1:]
    # Each name contributes to its own row and to the total. The default row ensures a total for an empty table.
    default_total = items.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("is_total")
    )
    return (
        counts_by_name.withColumn("is_total", F.explode(F.lit([False, True])))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("is_total", F.when(~F.col("is_total"), F.col("name")).alias("name"))
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns))
        .withColumn(
            "fault_rate",
            F.try_divide("fault_count", F.col("normal_count") + F.col("fault_count")),
        )
    )


def compute_undetermined_backlog(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Count undetermined items per creation month before and after the updates, plus those resolved or reopened."""
    was_undetermined = F.col("status").eqNullSafe(UNDETERMINED)
    is_undetermined = F.coalesce("update.status", "status").eqNullSafe(UNDETERMINED)
    return (
        with_latest_update(items, updates)
        .groupBy(extract_year_month(F.col("created_at")).alias("created_month"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(was_undetermined).alias("backlog_before"),
            F.count_if(is_undetermined).alias("backlog_now"),
            F.count_if(was_undetermined & ~is_undetermined).alias("resolved_count"),
            F.count_if(~was_undetermined & is_undetermined).alias("reopened_count"),
            F.count_if(was_undetermined & F.col("update").isNull()).alias(
                "untouched_count"
            ),
        )
    )


def compute_daily_status_counts(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the items in each status class at the end of every local day that the log spans.

    To avoid cross joining items with days, each class transition emits -1 for the old class and +1 for
    the new one on its day. Daily counts are the stored counts plus the running sum of those deltas.
    Every window partition has at most one row per calendar day.
    """
    classified_updates = updates.select(
        "item_id",
        local_day(F.col("ts")).alias("local_day"),
        "seq",
        status_class(F.col("status")).alias("class"),
    )
    stored_classes = items.select(
        "item_id", status_class(F.col("status")).alias("stored_class")
    )

    item_window = Window.partitionBy("item_id").orderBy("local_day")
    deltas = F.create_map("entered", F.lit(1), "left", F.lit(-1))
    transition_deltas = (
        classified_updates.groupBy("item_id", "local_day")
        .agg(F.max(F.struct("seq", "class")).alias("last"))
        .join(stored_classes, "item_id")
        .withColumn(
            "entered",
            F.max("last").over(item_window.rowsBetween(Window.unboundedPreceding, 0))[
                "class"
            ],
        )
        .withColumn(
            "left", F.coalesce(F.lag("entered").over(item_window), "stored_class")
        )
        .where(F.col("entered") != F.col("left"))
        .select("local_day", F.explode(deltas).alias("status_class", "step"))
    )
    # The initial counts have a null local_day, so they sort before the first day.
    initial_counts = stored_classes.select(
        F.col("stored_class").alias("status_class"), F.lit(1).alias("step")
    )
    date_spine = (
        classified_updates.agg(
            F.sequence(F.min("local_day"), F.max("local_day")).alias("days")
        )
        .select(F.explode("days").alias("local_day"))
        .select(
            "local_day",
            F.explode(F.lit(list(STATUS_CLASSES))).alias("status_class"),
            F.lit(0).alias("step"),
        )
    )
    class_window = (
        Window.partitionBy("status_class")
        .orderBy("local_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        transition_deltas.unionByName(date_spine)
        .unionByName(initial_counts, allowMissingColumns=True)
        .groupBy("local_day", "status_class")
        .agg(F.sum("step").alias("step"))
        .select(
            "local_day",
            "status_class",
            F.sum("step").over(class_window).alias("item_count"),
        )
        .where(F.col("local_day").isNotNull())
    )
