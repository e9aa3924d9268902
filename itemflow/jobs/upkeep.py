"""Maintenance jobs for the item table and its logs: upsert, repair, rebuild, restore and merge."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.defaults import apply_defaults
from itemflow.operators.mutations import (
    apply_status_updates,
    compact_updates,
    items_as_of,
    find_null_key_puts,
    put_items,
)
from itemflow.operators.replay import (
    APPLIED,
    WAITING,
    replay_logs,
    retry_unmatched_updates,
)
from itemflow.operators.stages import merge_stages
from itemflow.operators.validation import (
    validate_records,
    is_complete,
    project_items,
    with_outcome,
)
from itemflow.plans.latest import get_latest_per_key
from itemflow.plans.materialize import saved
from itemflow.schemas import ITEM_COLUMNS, PUT_SCHEMA, STATUS_UPDATE_SCHEMA
from itemflow.sources.folders import require_path_absent, join_path
from itemflow.sources.item_table import scan_items, write_items, write_snapshot
from itemflow.sources.tables import read_parquet, write_table


def check_puts(spark: SparkSession, puts_path: str, out_dir: str) -> DataFrame:
    """Validate a put log, partitioning rows into ``outcome=valid`` and ``outcome=invalid`` (any null column)."""
    require_path_absent(spark, out_dir)
    records = read_parquet(spark, puts_path, PUT_SCHEMA).select("seq", *ITEM_COLUMNS)
    return write_table(
        with_outcome(validate_records(records)), out_dir, split_by="outcome"
    )


def apply_puts(
    spark: SparkSession, items_path: str, puts_path: str, out_dir: str
) -> DataFrame:
    """Upsert full rows as is, including nulls.

    Writes the new table to ``items`` and puts with a null key to ``quarantine``.
    """
    require_path_absent(spark, out_dir)
    puts = read_parquet(spark, puts_path, PUT_SCHEMA)
    write_table(find_null_key_puts(puts).distinct(), join_path(out_dir, "quarantine"))
    return write_snapshot(
        put_items(scan_items(spark, items_path), puts), join_path(out_dir, "items")
    )


def save_with_defaults(
    spark: SparkSession,
    items_path: str,
    puts_path: str,
    out_dir: str,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert sparse records and backfill defaults so that the new ``items`` table has no nulls.

    Missing statuses and timestamps are filled with defaults, using a single value of ``now``. Rows from either
    ``source`` that still contain a null go to ``quarantine`` and never overwrite other rows.
    """
    require_path_absent(spark, out_dir)
    now = now or datetime.now().astimezone()
    stored = apply_defaults(scan_items(spark, items_path), now)
    puts = apply_defaults(read_parquet(spark, puts_path, PUT_SCHEMA), now)
    combined = stored.withColumn("source", F.lit("stored")).unionByName(
        puts.withColumn("source", F.lit("put")), allowMissingColumns=True
    )
    write_table(
        project_items(combined).rejects.distinct(), join_path(out_dir, "quarantine")
    )
    # Materialize the merge so that validation and the sorted write do not each recompute it.
    merged = saved(
        put_items(stored.where(is_complete()), puts.where(is_complete())), "merged"
    )
    return write_items(merged, join_path(out_dir, "items"))


def rebuild_items(
    spark: SparkSession,
    items_path: str,
    puts_path: str,
    updates_path: str,
    out_dir: str,
) -> DataFrame:
    """Rebuild the table into ``items`` by replaying the interleaved put and update logs on a snapshot."""
    require_path_absent(spark, out_dir)
    rebuilt = replay_logs(
        scan_items(spark, items_path),
        read_parquet(spark, puts_path, PUT_SCHEMA),
        read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA),
    )
    return write_snapshot(rebuilt, join_path(out_dir, "items"))


def retry_updates(
    spark: SparkSession,
    items_path: str,
    puts_path: str,
    updates_path: str,
    out_dir: str,
) -> DataFrame:
    """Retry updates whose keys are missing from the table but may since have been created by puts.

    Writes and returns ``verdicts``. Also writes ``new_items``, the items created by the puts with their
    updates applied, and ``waiting``, a log of pending updates for the next run.
    """
    require_path_absent(spark, out_dir)
    items = scan_items(spark, items_path)
    puts = read_parquet(spark, puts_path, PUT_SCHEMA)
    updates = read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA)
    verdicts = write_table(
        retry_unmatched_updates(items, puts, updates), join_path(out_dir, "verdicts")
    )
    write_table(
        verdicts.where(F.col("verdict") == WAITING).select(*updates.columns),
        join_path(out_dir, "waiting"),
    )
    new_items = (
        get_latest_per_key(puts.dropna(subset="item_id"))
        .select(*ITEM_COLUMNS)
        .join(items, "item_id", "left_anti")
    )
    applied_updates = verdicts.where(F.col("verdict") == APPLIED)
    write_snapshot(
        apply_status_updates(new_items, applied_updates),
        join_path(out_dir, "new_items"),
    )
    return verdicts


def restore_items(
    spark: SparkSession,
    items_path: str,
    updates_path: str,
    moment: datetime,
    out_dir: str,
) -> DataFrame:
    """Restore the table into ``items`` as of a UTC point in time, using its snapshot and the update log."""
    require_path_absent(spark, out_dir)
    updates = read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA)
    return write_snapshot(
        items_as_of(scan_items(spark, items_path), updates, moment),
        join_path(out_dir, "items"),
    )


def compact_update_log(
    spark: SparkSession, updates_path: str, out_dir: str
) -> DataFrame:
    """Compact the update log into ``updates``, with one row per key, without changing the replay result."""
    require_path_absent(spark, out_dir)
    updates = read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA)
    return write_table(compact_updates(updates), join_path(out_dir, "updates"))


def merge_stage_tables(
    spark: SparkSession, stored_path: str, staged_path: str, out_dir: str
) -> DataFrame:
    """Merge the tables of two deployment stages into ``items``, keeping the more recently updated row."""
    require_path_absent(spark, out_dir)
    merged = merge_stages(
        scan_items(spark, stored_path), scan_items(spark, staged_path)
    )
    return write_snapshot(merged, join_path(out_dir, "items"))
