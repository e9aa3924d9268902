"""Queries that backfill streaming jobs from the logs in a data directory, stopping after each batch."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.queries import sql_parts as sql
from itemflow.queries.items import scan_items
from itemflow.queries.requests import CHECKED_UPDATES_SQL
from itemflow.queries.seeds import ITEM_TABLE, ITEM_VERSIONS_SQL, SEED_TABLES_SQL
from itemflow.queries.upkeep import REBUILT_ITEMS_SQL
from itemflow.schemas import VALUE_COLUMNS
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_tables, table_path
from itemflow.streaming.backfill import backfill
from itemflow.streaming.counts import HourlyUpdatesStream, StatusTotalsStream
from itemflow.streaming.faults import FaultFollowUpStream, OpenFaultStream
from itemflow.streaming.items import PutAndUpdateStream, SeedStream, StatusUpdateStream
from itemflow.streaming.job import StreamJob
from itemflow.streaming.requests import CreateRequestStream, UpdateRequestStream
from itemflow.streaming.service import ServiceStream
from itemflow.streaming.sessions import SessionStream


def _run_backfill(job: StreamJob, data_dir: str, instalments: int = 2) -> DataFrame:
    source_logs = read_tables(job.spark, data_dir, *job.feeds)
    return backfill(
        job, source_logs, new_scratch_path(job.spark, "backfill"), instalments
    )


def stream_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream status updates and return the latest published item snapshot."""
    job = StatusUpdateStream(
        spark, new_scratch_path(spark, "live-items"), scan_items(spark, data_dir)
    )
    return _run_backfill(job, data_dir, instalments=3)


def stream_puts_and_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream puts and status updates and return the latest published item snapshot."""
    job = PutAndUpdateStream(
        spark, new_scratch_path(spark, "live-items"), scan_items(spark, data_dir)
    )
    return _run_backfill(job, data_dir)


ITEMS_AFTER_BOTH_LOGS_SQL = f"SELECT {sql.ITEM} FROM ({REBUILT_ITEMS_SQL})"


def stream_seed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream seed documents and return the final rows of all tables, each with its source file."""
    return _run_backfill(
        SeedStream(spark, new_scratch_path(spark, "live-tables")), data_dir
    )


SEEDED_TABLES_SQL = (
    f"{SEED_TABLES_SQL} SELECT table_name, {sql.ITEM}, file_path FROM survivors"
)


def stream_update_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw update requests and return the audit log of their outcomes."""
    job = UpdateRequestStream(
        spark, new_scratch_path(spark, "live-updates"), scan_items(spark, data_dir)
    )
    return _run_backfill(job, data_dir)


UPDATE_LEDGER_SQL = f"""
WITH decided AS (
    SELECT DISTINCT *,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN {sql.IS_STORED} THEN 'accepted' ELSE 'unmatched' END AS outcome
    FROM ({CHECKED_UPDATES_SQL})
)
SELECT seq, item_id, outcome, status, if(outcome = 'accepted', {sql.LOCAL_TIMESTAMP_TEXT}, NULL) AS updated_at,
       outcome = 'accepted' AND seq = max(seq) OVER (PARTITION BY item_id, outcome) AS is_current
FROM decided
"""


def stream_create_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream create requests and return the appended items."""
    return _run_backfill(
        CreateRequestStream(spark, new_scratch_path(spark, "live-creates")), data_dir
    )


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published item counts per status."""
    job = StatusTotalsStream(
        spark, new_scratch_path(spark, "live-totals"), scan_items(spark, data_dir)
    )
    return _run_backfill(job, data_dir)


STATUS_TOTALS_SQL = f"""
SELECT status, count(*) AS item_count,
       count(*) FILTER (item_id IN (SELECT item_id FROM status_updates)) AS updated_count
FROM {sql.CURRENT_ITEMS} GROUP BY status
"""


def stream_hourly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status updates per hour and status class."""
    return _run_backfill(
        HourlyUpdatesStream(spark, new_scratch_path(spark, "live-hours")), data_dir
    )


HOURLY_UPDATES_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, {sql.STATUS_CLASS} AS status_class, count(*) AS update_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.DISTINCT_UPDATES} GROUP BY hour_start, status_class
"""


def stream_open_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with an open fault and the time each fault was first reported."""
    job = OpenFaultStream(
        spark, new_scratch_path(spark, "live-faults"), scan_items(spark, data_dir)
    )
    return _run_backfill(job, data_dir)


OPEN_FAULTS_SQL = f"""
WITH open_reports AS (
    SELECT item_id, seq, ts FROM {sql.STORED_UPDATES}
    QUALIFY bool_and(status = 'fault') OVER (PARTITION BY item_id ORDER BY seq DESC)
)
SELECT item_id, name, image, min(seq) AS since_seq, arg_min(ts, seq) AS since_ts, count(*) AS report_count
FROM open_reports JOIN stored_items USING (item_id) GROUP BY item_id, name, image
"""


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each item's updates and return the inspection sessions with their final status."""
    return _run_backfill(
        SessionStream(spark, new_scratch_path(spark, "live-sessions")), data_dir
    )


SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER {sql.EVENT_TIME_WINDOW} + INTERVAL 30 MINUTE AS opens FROM {sql.DISTINCT_UPDATES}
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER {sql.EVENT_TIME_WINDOW} AS session_no FROM marked)
SELECT item_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS update_count,
       count(*) FILTER (status = 'fault') AS fault_count, last(status ORDER BY ts, seq) AS closing_status
FROM numbered GROUP BY item_id, session_no
"""


def stream_fault_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fault report to the first fetch of its item within the next 15 minutes, if any."""
    return _run_backfill(
        FaultFollowUpStream(spark, new_scratch_path(spark, "live-follow-ups")), data_dir
    )


FAULT_FOLLOW_UPS_SQL = f"""
SELECT u.seq, u.item_id, u.ts, min(f.ts) AS first_fetch_ts, count(f.ts) > 0 AS was_seen
FROM {sql.DISTINCT_UPDATES} u
LEFT JOIN fetch_requests f ON f.item_id = u.item_id AND f.ts BETWEEN u.ts AND u.ts + INTERVAL 15 MINUTE
WHERE status = 'fault' GROUP BY u.seq, u.item_id, u.ts
"""


def stream_whole_service(
    spark: SparkSession, data_dir: str, table_name: str = ITEM_TABLE
) -> DataFrame:
    """Stream gateway requests interleaved with bulk loads into the same table and return the responses."""
    items = scan_items(spark, data_dir)
    seeds_path = table_path(data_dir, "bulk_files")
    job = ServiceStream(
        spark, new_scratch_path(spark, "live-service"), items, seeds_path, table_name
    )
    return _run_backfill(job, data_dir).drop("http_status", "errors")


SERVICE_RESPONSES_SQL = f"""{ITEM_VERSIONS_SQL},
asked AS (
    SELECT seq, if(updated_at_arg <> '', 'updated_at', 'created_at') AS deciding,
           if(updated_at_arg <> '', updated_at_arg, created_at_arg) AS argument
    FROM routed WHERE route = 'list'
),
lists AS (
    SELECT *, lag(seq) OVER (PARTITION BY sort_column, direction ORDER BY seq) AS last_seq
    FROM (
        SELECT seq, if(argument IN ('ascend', 'descend'), argument, NULL) AS direction,
               if(direction IS NULL, NULL, deciding) AS sort_column
        FROM asked
    )
),
listings AS (
    SELECT l.seq, {sql.ITEM}, if(sort_column = 'updated_at', updated_at, created_at) AS stamp,
           if(direction IS NULL, NULL, row_number() OVER (
               PARTITION BY l.seq ORDER BY if(direction = 'ascend', stamp, ''), stamp DESC, item_id)) AS list_position
    FROM lists l JOIN versions v ON v.seq <= l.seq AND coalesce(next_seq > l.seq, true) WHERE {sql.IS_COMPLETE}
),
differences AS (
    SELECT now.* FROM listings now JOIN lists USING (seq)
    ANTI JOIN (SELECT seq AS last_seq, {sql.ITEM} FROM listings) USING (last_seq, {sql.ITEM})
    UNION ALL BY NAME
    (SELECT l.seq, item_id FROM lists l JOIN listings ON last_seq = listings.seq
     EXCEPT SELECT seq, item_id FROM listings)
),
answers AS (
    SELECT r.seq, route, r.item_id, r.item_id AS shown_id, {sql.VALUES},
           CASE WHEN is_invalid THEN 'invalid' WHEN v.seq IS NULL THEN 'not_found'
                WHEN list_count([{sql.VALUES}]) < 5 THEN 'incomplete' ELSE 'ok' END AS outcome
    FROM on_items r
    LEFT JOIN versions v ON v.item_id = r.item_id AND v.seq <= r.seq AND coalesce(next_seq > r.seq, true)
    UNION ALL BY NAME
    SELECT seq, route, item_id, coalesce(item_id, {sql.deterministic_id("gateway")}) AS shown_id, {sql.VALUES},
           if(errors = '', 'ok', 'invalid') AS outcome
    FROM {sql.validate_bodies("(SELECT seq, route, body FROM routed WHERE route = 'create')", sql.ITEM, "item_id")}
    UNION ALL BY NAME
    SELECT *, 'list' AS route, 'ok' AS outcome, item_id AS shown_id,
           (SELECT count(*) FROM listings WHERE listings.seq = lists.seq) AS item_count
    FROM lists LEFT JOIN differences USING (seq)
    UNION ALL BY NAME
    SELECT seq, route, 'unrouted' AS outcome FROM routed WHERE route IN ('bad_method', 'other')
)
SELECT seq, route, outcome, sort_column, direction, item_count, list_position, item_id,
       {", ".join(f"if(outcome = 'ok', {name}, NULL) AS {name}" for name in VALUE_COLUMNS)},
       if(outcome = 'ok' AND name IS NOT NULL, to_json(struct_pack(item_id := shown_id, {sql.VALUES}))::VARCHAR, NULL)
           AS body
FROM answers
"""
