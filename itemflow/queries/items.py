"""Queries for individual read, write and update operations on the item table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions import clock, status
from itemflow.jobs import upkeep
from itemflow.operators import defaults, lookup, mutations
from itemflow.operators.validation import flatten_errors
from itemflow.queries import sql_parts as sql
from itemflow.schemas import ITEM_COLUMNS
from itemflow.sources import item_table
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_table, table_path, table_paths


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full item table with its declared schema."""
    return item_table.scan_items(spark, table_path(data_dir, "stored_items"))


ALL_ITEMS_SQL = f"SELECT {sql.ITEM} FROM stored_items"


def write_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the items with no null fields to a table that enforces its constraints, and read them back."""
    return item_table.write_items(
        scan_items(spark, data_dir).dropna(), new_scratch_path(spark, "items")
    )


COMPLETE_ITEMS_SQL = f"SELECT {sql.ITEM} FROM stored_items WHERE {sql.IS_COMPLETE}"


def get_item(spark: SparkSession, data_dir: str, item_id: str = "1") -> DataFrame:
    """Look up one item by key."""
    return lookup.get_item(scan_items(spark, data_dir), item_id)


ONE_ITEM_SQL = f"SELECT {sql.ITEM} FROM stored_items WHERE item_id = '1'"


def get_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the fetch requests to the item table."""
    return lookup.get_items(
        scan_items(spark, data_dir), read_table(spark, data_dir, "fetch_requests")
    )


REQUESTED_ITEMS_SQL = f"""
SELECT seq, r.item_id, ts, i.item_id IS NOT NULL AS found, {sql.VALUES}
FROM fetch_requests r LEFT JOIN stored_items i ON r.item_id = i.item_id
"""


def update_status(
    spark: SparkSession,
    data_dir: str,
    item_id: str = "1",
    new_status: str = status.FAULT,
    now: datetime = datetime(2024, 3, 9, 18, 30, 0, 999_999),
) -> DataFrame:
    """Return the item table with one item's status updated."""
    return mutations.update_status(
        scan_items(spark, data_dir), item_id, new_status, now
    )


ITEMS_AFTER_ONE_UPDATE_SQL = """
SELECT item_id, name, image, if(item_id = '1', 'fault', status) AS status, created_at,
       if(item_id = '1', '2024-03-10 02:30:00', updated_at) AS updated_at
FROM stored_items
"""


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item table with all status updates applied."""
    return mutations.apply_status_updates(
        scan_items(spark, data_dir), read_table(spark, data_dir, "status_updates")
    )


CURRENT_ITEMS_SQL = f"SELECT * FROM {sql.CURRENT_ITEMS}"


def unmatched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status updates whose key is not in the item table."""
    return mutations.unmatched_updates(
        scan_items(spark, data_dir), read_table(spark, data_dir, "status_updates")
    )


UNMATCHED_UPDATES_SQL = (
    f"SELECT seq, item_id, status, ts FROM status_updates WHERE NOT {sql.IS_STORED}"
)


def put_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item table with all puts upserted."""
    return upkeep.apply_puts(
        spark,
        *table_paths(data_dir, "stored_items", "item_puts"),
        new_scratch_path(spark, "puts"),
    )


ITEMS_AFTER_PUTS_SQL = f"""
SELECT {sql.ITEM} FROM {sql.latest_per_key("item_puts")}
UNION ALL
SELECT {sql.ITEM} FROM stored_items ANTI JOIN item_puts USING (item_id)
"""


def project_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each put onto the six item columns and report missing values as validation errors."""
    validated_df = upkeep.check_puts(
        spark,
        table_path(data_dir, "item_puts"),
        new_scratch_path(spark, "checked-puts"),
    )
    return validated_df.select("seq", *ITEM_COLUMNS, *flatten_errors())


CHECKED_PUTS_SQL = f"""
SELECT seq, {sql.ITEM}, {sql.IS_COMPLETE} AS is_valid,
       concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}:null', NULL)" for name in ITEM_COLUMNS)}) AS errors
FROM item_puts
"""


def apply_defaults(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 3, 31, 16, 0, 0, 999_999),
) -> DataFrame:
    """Fill each put's missing status and timestamps with defaults."""
    return defaults.apply_defaults(
        read_table(spark, data_dir, "item_puts"), now
    ).select("seq", *ITEM_COLUMNS)


PUTS_WITH_DEFAULTS_SQL = """
SELECT seq, item_id, name, image, coalesce(status, 'undetermined') AS status,
       coalesce(created_at, '2024-04-01 00:00:00') AS created_at,
       coalesce(updated_at, '2024-04-01 00:00:00') AS updated_at
FROM item_puts
"""


def assign_ids(
    spark: SparkSession, data_dir: str, namespace: str = "puts"
) -> DataFrame:
    """Assign a deterministic ID to each put with a null key, keeping the original key as ``given_id``."""
    puts_df = read_table(spark, data_dir, "item_puts").withColumn(
        "given_id", F.col("item_id")
    )
    return defaults.assign_ids(puts_df, namespace).select(
        "seq", "given_id", *ITEM_COLUMNS
    )


PUTS_WITH_IDS_SQL = f"""
SELECT seq, item_id AS given_id, coalesce(item_id, {sql.deterministic_id("puts")}) AS item_id, {sql.VALUES} FROM item_puts
"""


def status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item's status to its numeric code, and the code back to a name."""
    code = status.status_code(F.col("status"))
    return scan_items(spark, data_dir).select(
        "item_id",
        "status",
        code.alias("status_code"),
        status.status_name(code).alias("status_name"),
    )


STATUS_CODES_SQL = """
SELECT item_id, status,
       CASE status WHEN 'undetermined' THEN 1 WHEN 'normal' THEN 2 WHEN 'fault' THEN 3 END AS status_code,
       CASE WHEN status IN ('undetermined', 'normal', 'fault') THEN status END AS status_name
FROM stored_items
"""


def local_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each status update's timestamp as the local time string used for ``updated_at``."""
    updates_df = read_table(spark, data_dir, "status_updates")
    return updates_df.select(
        "seq", "item_id", "ts", clock.local_stamp(F.col("ts")).alias("updated_at")
    )


UPDATE_STAMPS_SQL = f"SELECT seq, item_id, ts, {sql.LOCAL_TIMESTAMP_TEXT} AS updated_at FROM status_updates"
