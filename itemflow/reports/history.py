"""Item history reconstructed from the update log, since the table stores only the current state."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.clock import (
    SECOND,
    clock,
    interval,
    local_day,
    local_stamp,
    micros_between,
)
from itemflow.functions.status import STATUS_CLASSES, status_class
from itemflow.operators.mutations import status_update_columns_from_struct
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import checkpoint_reliably
from itemflow.plans.measures import lead_columns, lag_columns, running_sum, total
from itemflow.reports.timeline import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    get_stored_item_updates,
)
from itemflow.schemas import ITEM_COLUMNS


def _build_item_versions(items: DataFrame, updates: DataFrame) -> KeyedLog:
    """Return each item's stored state followed by its updates. The stored state's null ``seq`` sorts first."""
    states = items.select("item_id", "status", "updated_at").unionByName(
        updates, allowMissingColumns=True
    )
    return get_stored_item_updates(items, states, ARRIVAL_ORDER)


def build_status_history(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history, with each version valid from ``from_seq`` up to ``to_seq``.

    Version 0 is the stored row. Each update adds a version, even if the status is unchanged.
    """
    return (
        _build_item_versions(items, updates)
        .scan(versions_so_far=running_sum(F.lit(1)), next=lead_columns("seq"))
        .rows()
        .select(
            "item_id",
            (F.col("versions_so_far") - 1).alias("version_no"),
            "status",
            F.coalesce(local_stamp(F.col("ts")), "updated_at").alias("updated_at"),
            F.col("seq").alias("from_seq"),
            F.col("next.seq").alias("to_seq"),
            F.col("next").isNull().alias("is_current"),
        )
    )


def count_status_transitions(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Count transitions and distinct items per ``(from_status, to_status)`` pair, including self-transitions."""
    transitions = (
        _build_item_versions(items, updates)
        .scan(before=lag_columns("status"))
        .where(F.col("before").isNotNull())
        .aggregate(
            F.count("*").alias("moves"),
            by=[
                F.col("before.status").alias("from_status"),
                F.col("status").alias("to_status"),
            ],
        )
        .groupBy("from_status", "to_status")
        .agg(F.sum("moves").alias("transition_count"), F.count("*").alias("item_count"))
    )
    # Statuses are free text, so even a single from_status can have too many pairs for one task.
    by_from_status = KeyedLog.of(
        checkpoint_reliably(transitions), "from_status", ["to_status"]
    )
    return (
        by_from_status.scan(leaving=total(F.col("transition_count")))
        .rows()
        .select(
            *transitions.columns,
            (F.col("transition_count") / F.col("leaving")).alias("from_share"),
        )
    )


def find_overwritten_updates(
    items: DataFrame, updates: DataFrame, race_micros: int = SECOND
) -> DataFrame:
    """Return updates whose status was changed by an older ('out_of_order') or near-simultaneous ('race') update."""
    ts, next_ts = F.col("ts"), F.col("next.ts")
    return (
        get_stored_item_updates(items, updates, ARRIVAL_ORDER)
        .scan(next=lead_columns("seq", "status", "ts"))
        .where(
            (F.col("next.status") != F.col("status"))
            & (next_ts < ts + interval(race_micros))
        )
        .rows()
        .select(
            "item_id",
            "seq",
            "status",
            "ts",
            F.col("next.seq").alias("next_seq"),
            F.col("next.status").alias("next_status"),
            next_ts.alias("next_ts"),
            F.when(next_ts < ts, "out_of_order").otherwise("race").alias("conflict"),
        )
    )


def compute_time_in_status(
    items: DataFrame, updates: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the microseconds each item spent in each status class between ``start`` and ``end``."""
    period_start = clock(start)
    period_end = clock(end)

    def clamp_to_period(ts_column: str) -> Column:
        # `least` ignores nulls, so an open-ended status lasts until the end of the period.
        return F.greatest(period_start, F.least(F.col(ts_column), period_end))

    duration = micros_between(clamp_to_period("ts"), clamp_to_period("next.ts"))
    initial_duration = micros_between(period_start, clamp_to_period("first_ts"))
    class_col = status_class(F.col("status"))
    update_durations = (
        KeyedLog.of(updates, order=EVENT_TIME_ORDER)
        .distinct()
        .scan(next=lead_columns("ts"))
        .aggregate(
            F.min("ts").alias("first_ts"),
            *(
                F.sum(F.when(class_col == name, duration)).alias(name)
                for name in STATUS_CLASSES
            ),
        )
    )
    return items.join(update_durations, "item_id", "left").select(
        "item_id",
        *(
            (
                F.when(class_col == name, initial_duration).otherwise(0)
                + F.zeroifnull(name)
            ).alias(f"{name}_micros")
            for name in STATUS_CLASSES
        ),
    )


def compute_daily_deltas(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the items updated on each local day, with that day's last update applied.

    Aggregating to one row per key and day before the join limits skew from hot keys.
    """
    daily_updates = (
        updates.distinct()
        .groupBy("item_id", local_day(F.col("ts")).alias("local_day"))
        .agg(
            F.max_by(F.struct("status", "ts"), "seq").alias("update"),
            F.count("*").alias("update_count"),
        )
    )
    return (
        daily_updates.join(items, "item_id")
        .withColumns(status_update_columns_from_struct("update"))
        .select("local_day", *ITEM_COLUMNS, "update_count")
    )
