"""Data quality checks for the item table and its input feeds."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.queries import sql_parts as sql
from itemflow.queries.requests import CHECKED_CREATES_SQL
from itemflow.reports import quality, traffic
from itemflow.schemas import ITEM_COLUMNS
from itemflow.sources.tables import read_table, read_tables


def item_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the item table."""
    return quality.profile_columns(read_table(spark, data_dir, "stored_items"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
           CAST(max(length(value)) AS INTEGER) AS max_length,
           first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_count
    FROM (SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS frequency FROM stored_items)
    """ for name in ITEM_COLUMNS)


def audit_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose timestamp strings are missing, invalid or out of order."""
    return quality.audit_timestamp_strings(read_table(spark, data_dir, "stored_items"))


def _time_check_sql(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"""
    CASE WHEN {text} IS NULL THEN 'missing' WHEN NOT regexp_full_match({text}, '{pattern}') THEN 'bad_format'
         WHEN CAST(TRY_CAST({text} AS TIMESTAMP) AS VARCHAR) = {text} THEN 'ok' ELSE 'impossible' END
    """


TIME_TEXT_AUDIT_SQL = f"""
SELECT item_id, created_at, updated_at, {_time_check_sql("created_at")} AS created_check,
       {_time_check_sql("updated_at")} AS updated_check,
       created_check = 'ok' AND updated_check = 'ok' AND updated_at < created_at AS is_reversed
FROM stored_items WHERE created_check <> 'ok' OR updated_check <> 'ok' OR is_reversed
"""


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses other than the three valid values per source table and suggest corrections."""
    table_names = ("stored_items", "item_puts", "status_updates")
    return quality.find_unknown_statuses(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


UNKNOWN_STATUSES_SQL = f"""
SELECT source_table, status, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
       CASE translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'undetermined' THEN 'undetermined' WHEN 'normal' THEN 'normal' WHEN 'fault' THEN 'fault'
            WHEN '1' THEN 'undetermined' WHEN '2' THEN 'normal' WHEN '3' THEN 'fault' END AS suggestion
FROM (
    SELECT 'stored_items' AS source_table, item_id, status FROM stored_items
    UNION ALL SELECT 'item_puts', item_id, status FROM (SELECT DISTINCT * FROM item_puts)
    UNION ALL SELECT 'status_updates', item_id, status FROM {sql.DISTINCT_UPDATES}
)
WHERE status NOT IN ('undetermined', 'normal', 'fault') GROUP BY source_table, status
"""


def write_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose puts violate the uniqueness or not-null constraints."""
    return quality.find_constraint_violations(read_table(spark, data_dir, "item_puts"))


WRITE_VIOLATIONS_SQL = f"""
SELECT item_id, count(*) AS row_count, count(DISTINCT [{sql.VALUES}]) AS version_count,
       count(*) FILTER (NOT ({sql.IS_COMPLETE})) AS incomplete_rows
FROM item_puts GROUP BY item_id HAVING row_count > 1 OR incomplete_rows > 0
"""


def create_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs supplied in create requests that conflict with a stored item or another request."""
    return quality.find_create_id_conflicts(
        *read_tables(spark, data_dir, "stored_items", "create_requests")
    )


ID_CONFLICTS_SQL = f"""
SELECT * FROM (
    SELECT item_id, {sql.IS_STORED} AS is_stored, count(DISTINCT seq) AS request_count,
           count(DISTINCT [{sql.VALUES}]) AS version_count, min(seq) AS first_seq, max(seq) AS last_seq
    FROM ({CHECKED_CREATES_SQL}) WHERE item_id IS NOT NULL GROUP BY item_id
)
WHERE is_stored OR request_count > 1
"""


def linked_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate items into connected components linked by shared images."""
    return quality.group_items_by_shared_image(
        *read_tables(spark, data_dir, "stored_items", "item_puts")
    )


LINKED_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT item_id, image FROM stored_items UNION SELECT item_id, image FROM item_puts WHERE item_id IS NOT NULL
),
linking AS (SELECT * FROM pairs WHERE image <> '' QUALIFY count(*) OVER (PARTITION BY image) <= 20),
reach(item_id, linked_id) AS (
    SELECT item_id, item_id FROM pairs
    UNION
    SELECT r.item_id, b.item_id FROM reach r JOIN linking a ON a.item_id = r.linked_id JOIN linking b USING (image)
)
SELECT item_id, min(linked_id) AS group_id, count(*) AS group_size FROM reach GROUP BY item_id
"""


def update_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, unmatched and late-arriving updates per day."""
    return traffic.compute_update_log_health(
        *read_tables(spark, data_dir, "stored_items", "status_updates")
    )


LOG_HEALTH_SQL = f"""
SELECT local_day, count(*) AS delivered_rows, count(DISTINCT seq) AS update_count,
       count(DISTINCT seq) FILTER (NOT is_stored) AS unmatched_count,
       count(DISTINCT seq) FILTER (lag > 600000000) AS late_count, max(lag) AS max_lag_micros
FROM (
    SELECT seq, {sql.LOCAL_DAY} AS local_day, {sql.IS_STORED} AS is_stored,
           epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS lag
    FROM status_updates
)
GROUP BY local_day
"""


def usage_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each caller's monthly traffic with the quota and the rate limit."""
    return traffic.audit_usage_plan(read_table(spark, data_dir, "gateway_requests"))


PLAN_USAGE_SQL = """
SELECT caller_id, CAST(date_trunc('month', clock_second) AS DATE) AS month_start,
       CAST(sum(requests) AS BIGINT) AS request_count, greatest(request_count - 5000, 0) AS over_quota,
       max(requests) AS peak_per_second, count(*) FILTER (requests > 100) AS seconds_over_rate
FROM (
    SELECT caller_id, date_trunc('second', ts) AS clock_second, count(DISTINCT seq) AS requests
    FROM gateway_requests GROUP BY ALL
)
GROUP BY caller_id, month_start
"""
