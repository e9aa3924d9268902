"""Listings and exports of the item table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.clock import on_local_day
from itemflow.operators.export import PAGE_SIZE, build_envelope_pages, export_json
from itemflow.operators.listing import (
    BY_KEY,
    NEWEST_FIRST,
    Ordering,
    rank_items,
    resolve_ordering,
)
from itemflow.operators.mutations import apply_status_updates
from itemflow.operators.validation import project_items
from itemflow.reports.history import compute_daily_deltas, build_status_history
from itemflow.schemas import ITEM_SCHEMA, STATUS_UPDATE_SCHEMA
from itemflow.sources.daily_folders import read_daily_partitions, write_daily_partitions
from itemflow.sources.folders import require_path_absent, join_path
from itemflow.sources.item_table import scan_items
from itemflow.sources.json_lines import read_ordered_lines, write_ordered_lines
from itemflow.sources.tables import read_parquet, write_table

DAILY_DELTA_SCHEMA = f"local_day date, {ITEM_SCHEMA}, update_count bigint"


def export_listing(items: DataFrame, ordering: Ordering | None, path: str) -> None:
    """Write items as JSON Lines so that reading the files in name order preserves the sort order."""
    write_ordered_lines(export_json(items, order_by=ordering), path)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported listing, adding each line's position as ``list_position``."""
    return read_ordered_lines(spark, path, ITEM_SCHEMA, "list_position")


def list_and_export(
    spark: SparkSession,
    items_path: str,
    out_dir: str,
    created_at: str | None = None,
    updated_at: str | None = None,
) -> DataFrame:
    """Export the table as JSON Lines, sorted according to the ``created_at`` and ``updated_at`` arguments.

    Writes complete rows to ``listing`` and rows with a null column to ``quarantine``.
    """
    require_path_absent(spark, out_dir)
    complete_items, incomplete_items = project_items(scan_items(spark, items_path))
    write_table(incomplete_items, join_path(out_dir, "quarantine"))
    listing_path = join_path(out_dir, "listing")
    export_listing(
        complete_items, resolve_ordering(created_at, updated_at), listing_path
    )
    return read_listing(spark, listing_path)


def export_envelopes(
    spark: SparkSession,
    items_path: str,
    out_dir: str,
    created_at: str | None = None,
    updated_at: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Export the complete items as paginated list responses, one JSON envelope per line.

    Writes ``envelopes`` in page order and returns the pages. Items are sorted by key if no ordering is given.
    """
    require_path_absent(spark, out_dir)
    complete_items = project_items(scan_items(spark, items_path)).valid
    pages = build_envelope_pages(
        complete_items, resolve_ordering(created_at, updated_at) or BY_KEY, page_size
    )
    write_ordered_lines(pages.select("value"), join_path(out_dir, "envelopes"))
    return pages


def list_recently_changed(
    spark: SparkSession, items_path: str, updates_path: str
) -> DataFrame:
    """Apply the update log and list all items, most recently updated first.

    Rows are returned in sort order and include ``list_position``.
    """
    updates = read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA)
    return rank_items(
        apply_status_updates(scan_items(spark, items_path), updates), NEWEST_FIRST
    )


def read_daily_updates(
    spark: SparkSession, updates_path: str, day: date | None
) -> DataFrame:
    """Read the update log, optionally for one local date, pruning ``local_day`` partitions if the log has them."""
    updates = read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA)
    if day is not None:
        updates = updates.where(on_local_day(F.col("ts"), day))
        if "local_day" in updates.columns:
            updates = updates.where(F.col("local_day") == day.isoformat())
    return updates.select("seq", "item_id", "status", "ts")


def export_daily_deltas(
    spark: SparkSession,
    items_path: str,
    updates_path: str,
    out_dir: str,
    day: date | None = None,
) -> DataFrame:
    """Export changed items partitioned by local date, so consumers need not reread the full table.

    If ``day`` is given, only that day is exported, overwriting its partition in ``out_dir`` and
    leaving the others unchanged. Returns the current contents of all partitions.
    """
    deltas = compute_daily_deltas(
        scan_items(spark, items_path), read_daily_updates(spark, updates_path, day)
    )
    write_daily_partitions(deltas, out_dir, day)
    return read_daily_partitions(spark, out_dir, DAILY_DELTA_SCHEMA)


def export_status_history(
    spark: SparkSession, items_path: str, updates_path: str, out_dir: str
) -> DataFrame:
    """Write every version of every item, with its validity interval, to ``history``."""
    require_path_absent(spark, out_dir)
    history = build_status_history(
        scan_items(spark, items_path),
        read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA),
    )
    return write_table(history, join_path(out_dir, "history"))
