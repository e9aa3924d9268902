"""Maintenance queries that repair, rebuild, restore and merge the item table and compact its logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs import upkeep
from itemflow.operators import stages
from itemflow.queries import sql_parts as sql
from itemflow.schemas import VALUE_COLUMNS
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_tables, table_path, table_paths


def save_items_with_defaults(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Fill defaults in stored rows and puts, quarantine rows that remain incomplete and write the table."""
    paths = table_paths(data_dir, "stored_items", "item_puts")
    return upkeep.save_with_defaults(
        spark, *paths, new_scratch_path(spark, "saved"), now
    )


REPAIRED_ITEMS_SQL = f"""
SELECT item_id, name, image, coalesce(status, 'undetermined') AS status,
       coalesce(created_at, '2024-04-01 08:00:00') AS created_at,
       coalesce(updated_at, '2024-04-01 08:00:00') AS updated_at
FROM (FROM stored_items UNION ALL BY NAME FROM item_puts)
WHERE item_id IS NOT NULL AND name IS NOT NULL AND image IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC NULLS LAST) = 1
"""


def replay_puts_and_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table from its snapshot and the put and update logs, recording each row's last write type."""
    paths = table_paths(data_dir, "stored_items", "item_puts", "status_updates")
    return upkeep.rebuild_items(spark, *paths, new_scratch_path(spark, "rebuilt"))


REBUILT_ITEMS_SQL = f"""
WITH base AS (
    SELECT {sql.ITEM}, seq AS put_seq FROM {sql.latest_per_key("item_puts")}
    UNION ALL
    SELECT {sql.ITEM}, NULL FROM stored_items ANTI JOIN item_puts USING (item_id)
),
updates AS (
    SELECT *, {sql.IS_STORED} OR EXISTS (FROM item_puts p WHERE p.item_id = u.item_id AND p.seq <= u.seq) AS applies
    FROM {sql.DISTINCT_UPDATES} u
),
tallies AS (
    SELECT item_id, count(*) FILTER (applies) AS applied, count(*) FILTER (NOT applies) AS lost
    FROM updates GROUP BY item_id
)
SELECT b.item_id, name, image, coalesce(u.status, b.status) AS status, created_at,
       coalesce({sql.LOCAL_TIMESTAMP_TEXT}, b.updated_at) AS updated_at,
       CASE WHEN u.seq IS NOT NULL THEN 'update' WHEN put_seq IS NOT NULL THEN 'put' ELSE 'stored' END AS last_write,
       coalesce(applied, 0) AS applied_updates, coalesce(lost, 0) AS lost_updates
FROM base b
LEFT JOIN {sql.latest_per_key("status_updates")} u ON u.item_id = b.item_id AND u.seq >= coalesce(put_seq, u.seq)
LEFT JOIN tallies t ON t.item_id = b.item_id
"""


def retry_unmatched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry updates with unmatched keys against the put log and return each outcome."""
    paths = table_paths(data_dir, "stored_items", "item_puts", "status_updates")
    return upkeep.retry_updates(spark, *paths, new_scratch_path(spark, "retried")).drop(
        "ts"
    )


RETRY_VERDICTS_SQL = f"""
SELECT seq, item_id, status, put_seq,
       CASE WHEN put_seq IS NULL THEN 'waiting' WHEN put_seq > seq THEN 'stale'
            WHEN seq < max(seq) OVER (PARTITION BY item_id) THEN 'superseded' ELSE 'applied' END AS verdict
FROM {sql.DISTINCT_UPDATES} LEFT JOIN (SELECT item_id, max(seq) AS put_seq FROM item_puts GROUP BY item_id) USING (item_id)
WHERE NOT {sql.IS_STORED}
"""


def restore_items_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Write and return a point-in-time snapshot of the item table as of ``moment``."""
    paths = table_paths(data_dir, "stored_items", "status_updates")
    return upkeep.restore_items(
        spark, *paths, moment, new_scratch_path(spark, "restored")
    )


RESTORED_ITEMS_SQL = f"""
WITH earlier AS (SELECT * FROM status_updates WHERE ts < TIMESTAMP '2024-02-15 00:00:00')
SELECT * FROM {sql.apply_updates("stored_items", "earlier")}
"""


def compact_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the update log to the latest row per key, then write and return it."""
    return upkeep.compact_update_log(
        spark,
        table_path(data_dir, "status_updates"),
        new_scratch_path(spark, "compacted"),
    )


COMPACTED_LOG_SQL = """
SELECT item_id, max(u.seq) AS seq, arg_max(status, u.seq) AS status, arg_max(ts, u.seq) AS ts,
       count(DISTINCT u.seq) - 1 AS dropped_updates, count(*) - count(DISTINCT u.seq) AS dropped_repeats
FROM status_updates u GROUP BY item_id
"""


def merge_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the item tables of both deployment stages, then write and return the result."""
    paths = table_paths(data_dir, "stored_items", "staged_items")
    return upkeep.merge_stage_tables(spark, *paths, new_scratch_path(spark, "merged"))


MERGED_STAGES_SQL = """
SELECT * FROM (SELECT *, 'stored' AS taken_from FROM stored_items UNION ALL SELECT *, 'staged' FROM staged_items)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, taken_from = 'staged') = 1
"""


def diff_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the two deployment stages."""
    return stages.diff_stages(
        *read_tables(spark, data_dir, "stored_items", "staged_items")
    )


_CHANGED_COLUMNS = " UNION ALL ".join(f"""
    SELECT item_id, '{name}', 'changed', a.{name}, b.{name}
    FROM stored_items a JOIN staged_items b USING (item_id) WHERE a.{name} IS DISTINCT FROM b.{name}
    """ for name in VALUE_COLUMNS)
STAGE_DIFFERENCES_SQL = f"""
SELECT item_id, 'item_id' AS column_name, 'only_stored' AS difference, item_id AS stored_value, NULL AS staged_value
FROM stored_items ANTI JOIN staged_items USING (item_id)
UNION ALL
SELECT item_id, 'item_id', 'only_staged', NULL, item_id FROM staged_items ANTI JOIN stored_items USING (item_id)
UNION ALL {_CHANGED_COLUMNS}
"""
