"""Apply updates and upserts to the item table. Each mutation returns a new table without modifying its input.

Conflicting changes to a key are resolved by the highest ``seq``. Timestamps are never used for this, because
requests can arrive late and timestamps have only second precision.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.clock import clock, local_stamp
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.latest import get_latest_per_key


def status_update_columns(
    condition: Column, status: Column, ts: Column
) -> dict[str, Column]:
    """Return ``withColumns`` expressions for an update. ``updated_at`` is set even if the status is unchanged."""
    return {
        "status": F.when(condition, status).otherwise(F.col("status")),
        "updated_at": F.when(condition, local_stamp(ts)).otherwise(F.col("updated_at")),
    }


def status_update_columns_from_struct(update_column: str) -> dict[str, Column]:
    """Apply :func:`status_update_columns` to a struct of ``status`` and ``ts``. A null struct means no update."""
    update = F.col(update_column)
    return status_update_columns(update.isNotNull(), update["status"], update["ts"])


def update_status(
    items: DataFrame, item_id: str, status: str, now: datetime | None = None
) -> DataFrame:
    """Update one item's status and set its ``updated_at`` to ``now``. An unknown key is a no-op."""
    return items.withColumns(
        status_update_columns(
            F.col("item_id") == F.lit(str(item_id)), F.lit(status), clock(now)
        )
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest ``update`` for each ``item_id``, as a struct of ``seq``, ``status`` and ``ts``."""
    return updates.groupBy("item_id").agg(
        F.max_by(F.struct("seq", "status", "ts"), "seq").alias("update")
    )


def with_latest_update(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each item's latest ``update``, or null if it has none, without applying it.

    The log is reduced to one row per key first, so hot keys cannot skew the join.
    """
    return items.join(get_latest_updates(updates), "item_id", "left")


def apply_status_updates(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a log of ``(seq, item_id, status, ts)`` updates as if they ran sequentially in ``seq`` order.

    Updates for unknown keys are skipped; :func:`unmatched_updates` finds them.
    """
    return (
        with_latest_update(items, updates)
        .withColumns(status_update_columns_from_struct("update"))
        .select(*items.columns)
    )


def items_as_of(items: DataFrame, updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Apply only the updates with an event time before ``cutoff``, including late arrivals."""
    return apply_status_updates(items, updates.where(F.col("ts") < clock(cutoff)))


def unmatched_updates(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all updates whose key is not in the table, including duplicates."""
    return (
        KeyedLog.of(updates)
        .join(items.select("item_id"), "left_anti")
        .rows()
        .select(*updates.columns)
    )


def compact_updates(updates: DataFrame) -> DataFrame:
    """Compact the log to the latest update per key, with counts of the superseded and duplicate updates dropped."""
    return (
        updates.groupBy("item_id", "seq", "status", "ts")
        .agg(F.count("*").alias("copies"))
        .groupBy("item_id")
        .agg(
            F.max_by(F.struct("seq", "status", "ts"), "seq").alias("update"),
            (F.count("*") - 1).alias("dropped_updates"),
            F.sum(F.col("copies") - 1).alias("dropped_repeats"),
        )
        .select("item_id", "update.*", "dropped_updates", "dropped_repeats")
    )


def put_items(
    items: DataFrame, puts: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Upsert full rows, keeping the last put per key by ``order``, including its nulls and timestamps.

    Puts with a null key are skipped; :func:`find_null_key_puts` reports them. If the puts have few enough
    keys for Spark to broadcast them, the table is not shuffled.
    """
    latest_puts = get_latest_per_key(
        puts.dropna(subset="item_id").select(*items.columns, *order), order=order
    ).select(*items.columns)
    return items.join(latest_puts, "item_id", "left_anti").unionByName(latest_puts)


def find_null_key_puts(puts: DataFrame) -> DataFrame:
    """Return the puts rejected for having a null key, with their ``errors``."""
    return puts.where(F.col("item_id").isNull()).withColumn(
        "errors", F.array(F.lit("item_id:null"))
    )
