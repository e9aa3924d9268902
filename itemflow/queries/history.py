"""Queries on item history derived from the status update log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from itemflow.functions.status import STATUS_CLASSES
from itemflow.jobs import exports
from itemflow.queries import sql_parts as sql
from itemflow.queries.items import apply_status_updates
from itemflow.reports import faults, history, status_counts
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_tables, table_paths

_TABLE_AND_LOG = ("stored_items", "status_updates")


def item_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the SCD Type 2 history table, with one row per item version."""
    return exports.export_status_history(
        spark,
        *table_paths(data_dir, *_TABLE_AND_LOG),
        new_scratch_path(spark, "history"),
    )


STATUS_HISTORY_SQL = f"""
SELECT item_id, row_number() OVER versions - 1 AS version_no, status, updated_at, seq AS from_seq,
       lead(seq) OVER versions AS to_seq, to_seq IS NULL AS is_current
FROM (
    SELECT item_id, status, {sql.LOCAL_TIMESTAMP_TEXT} AS updated_at, seq FROM {sql.STORED_UPDATES}
    UNION ALL
    SELECT item_id, status, updated_at, NULL FROM stored_items
)
WINDOW versions AS (PARTITION BY item_id ORDER BY seq NULLS FIRST)
"""


def daily_delta_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's changed items to a daily partition and read them back."""
    return exports.export_daily_deltas(
        spark,
        *table_paths(data_dir, *_TABLE_AND_LOG),
        new_scratch_path(spark, "deltas"),
    )


DAILY_DELTAS_SQL = f"""
SELECT {sql.LOCAL_DAY} AS local_day, item_id, name, image, arg_max(u.status, seq) AS status, created_at,
       arg_max({sql.LOCAL_TIMESTAMP_TEXT}, seq) AS updated_at, count(*) AS update_count
FROM {sql.DISTINCT_UPDATES} u JOIN stored_items USING (item_id)
GROUP BY local_day, item_id, name, image, created_at
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of statuses."""
    return history.count_status_transitions(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT item_id) AS item_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM (
    SELECT item_id, coalesce(lag(u.status) OVER {sql.ARRIVAL_WINDOW}, i.status) AS from_status, u.status AS to_status
    FROM {sql.DISTINCT_UPDATES} u JOIN stored_items i USING (item_id)
)
GROUP BY from_status, to_status
"""


def overwritten_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status updates overwritten by an out-of-order or nearly simultaneous update."""
    return history.find_overwritten_updates(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


OVERWRITTEN_UPDATES_SQL = f"""
SELECT item_id, seq, status, ts, lead(seq) OVER arrival AS next_seq, lead(status) OVER arrival AS next_status,
       lead(ts) OVER arrival AS next_ts, if(next_ts < ts, 'out_of_order', 'race') AS conflict
FROM {sql.STORED_UPDATES}
WINDOW arrival AS {sql.ARRIVAL_WINDOW}
QUALIFY next_status <> status AND next_ts < ts + INTERVAL 1 SECOND
"""


def time_in_status(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Compute the time each item spent in each status class between ``start`` and ``end``."""
    return history.compute_time_in_status(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG), start, end
    )


_MICROS_PER_CLASS = ", ".join(
    f"CAST(sum(if({sql.STATUS_CLASS} = '{name}', micros, 0)) AS BIGINT) AS {name}_micros"
    for name in STATUS_CLASSES
)
TIME_IN_STATUS_SQL = f"""
WITH spans AS (
    SELECT item_id, status, greatest(ts, TIMESTAMP '2024-01-01') AS since,
           least(lead(ts) OVER (PARTITION BY item_id ORDER BY ts NULLS FIRST, seq), TIMESTAMP '2024-04-01') AS until,
           greatest(epoch_us(until) - epoch_us(since), 0) AS micros
    FROM (FROM {sql.STORED_UPDATES} UNION ALL BY NAME SELECT item_id, status FROM stored_items)
)
SELECT item_id, {_MICROS_PER_CLASS} FROM spans GROUP BY item_id
"""


def status_counts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by name and current status, with the fault rate and a grand total."""
    return status_counts.count_statuses_by_name(apply_status_updates(spark, data_dir))


_COUNT_PER_CLASS = ", ".join(
    f"count(*) FILTER ({sql.STATUS_CLASS} = '{name}') AS {name}_count"
    for name in STATUS_CLASSES
)
STATUS_COUNTS_SQL = f"""
SELECT grouping(name) = 1 AS is_total, name, count(*) AS item_count, {_COUNT_PER_CLASS},
       fault_count / nullif(normal_count + fault_count, 0) AS fault_rate
FROM {sql.CURRENT_ITEMS} GROUP BY ROLLUP (name)
"""


def undetermined_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backlog of undetermined items before and after the updates, by creation month."""
    return status_counts.compute_undetermined_backlog(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


BACKLOG_SQL = f"""
SELECT created_month, count(*) AS item_count, count(*) FILTER (was) AS backlog_before,
       count(*) FILTER (is_now) AS backlog_now, count(*) FILTER (was AND NOT is_now) AS resolved_count,
       count(*) FILTER (is_now AND NOT was) AS reopened_count, count(*) FILTER (was AND seq IS NULL) AS untouched_count
FROM (
    SELECT if(regexp_matches(created_at, '^[0-9]{{4}}-(0[1-9]|1[0-2])-'), created_at[:7], 'unknown') AS created_month,
           i.status IS NOT DISTINCT FROM 'undetermined' AS was,
           coalesce(u.status, i.status) IS NOT DISTINCT FROM 'undetermined' AS is_now, seq
    FROM stored_items i LEFT JOIN {sql.latest_per_key("status_updates")} u USING (item_id)
)
GROUP BY created_month
"""


def daily_status_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in each status class at the end of each day."""
    return status_counts.compute_daily_status_counts(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


DAILY_CENSUS_SQL = f"""
WITH dated AS (SELECT *, {sql.LOCAL_DAY} AS day FROM status_updates),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS local_day FROM dated),
states AS (
    SELECT DISTINCT item_id, day, arg_max(status, seq) OVER (PARTITION BY item_id ORDER BY day) AS status
    FROM dated WHERE {sql.IS_STORED}
    UNION ALL
    SELECT item_id, DATE '-infinity', status FROM stored_items
),
spans AS (
    SELECT {sql.STATUS_CLASS} AS class, day AS since,
           lead(day, 1, DATE 'infinity') OVER (PARTITION BY item_id ORDER BY day) AS until
    FROM states
)
SELECT local_day, status_class, count(class) AS item_count
FROM (SELECT local_day, unnest({list(STATUS_CLASSES)}) AS status_class FROM days)
LEFT JOIN spans ON class = status_class AND since <= local_day AND local_day < until
GROUP BY local_day, status_class
"""


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive fault reports into episodes with a start, an end and a duration."""
    return faults.build_fault_episodes(*read_tables(spark, data_dir, *_TABLE_AND_LOG))


FAULT_EPISODES_SQL = f"""
WITH placed AS (SELECT *, row_number() OVER {sql.EVENT_TIME_WINDOW} AS place FROM {sql.STORED_UPDATES}),
runs AS (
    SELECT item_id, arg_min(seq, place) AS start_seq, min(ts) AS start_ts, count(*) AS report_count,
           max(place) + 1 AS place
    FROM (SELECT *, place - row_number() OVER {sql.EVENT_TIME_WINDOW} AS run FROM placed WHERE status = 'fault')
    GROUP BY item_id, run
)
SELECT item_id, start_seq, start_ts, report_count, ts AS end_ts, status AS end_status,
       epoch_us(ts) - epoch_us(start_ts) AS duration_micros
FROM runs LEFT JOIN placed USING (item_id, place)
"""


def repair_times_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fault episode counts and repair time statistics by item name."""
    return faults.compute_repair_times_by_name(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


REPAIR_TIMES_SQL = f"""
SELECT name, count(*) AS episode_count, count(*) - count(end_ts) AS open_count,
       avg(duration_micros / 1e6) AS mean_seconds, quantile_cont(duration_micros / 1e6, 0.5) AS median_seconds,
       quantile_cont(duration_micros / 1e6, 0.9) AS p90_seconds
FROM ({FAULT_EPISODES_SQL}) JOIN stored_items USING (item_id) GROUP BY name
"""


def flapping_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect items that switch repeatedly between normal and fault within 24 hours."""
    return faults.detect_flapping_items(*read_tables(spark, data_dir, *_TABLE_AND_LOG))


FLAPPING_ITEMS_SQL = f"""
WITH flips AS (
    SELECT * FROM {sql.STORED_UPDATES} WHERE status IN ('normal', 'fault')
    QUALIFY lag(status) OVER {sql.EVENT_TIME_WINDOW} <> status
),
loads AS (
    SELECT item_id, ts, count(*) OVER (PARTITION BY item_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING) AS flips
    FROM flips
)
SELECT item_id, count(*) AS flip_count, max(flips) AS peak_flips, first(ts ORDER BY flips DESC, ts) AS peak_ts
FROM loads GROUP BY item_id HAVING peak_flips >= 3
"""


def fault_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which unusually many items with the same name were reported faulty."""
    return faults.detect_fault_spike_days(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


FAULT_SPIKES_SQL = f"""
WITH days AS (
    SELECT name, {sql.LOCAL_DAY} AS local_day, count(DISTINCT item_id) AS fault_items
    FROM status_updates u JOIN stored_items USING (item_id) WHERE u.status = 'fault' GROUP BY name, local_day
)
SELECT *, CAST(coalesce(sum(fault_items) OVER week_before, 0) AS BIGINT) AS prior_sum
FROM days
WINDOW week_before AS (
    PARTITION BY name ORDER BY local_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY fault_items >= 3 AND 7 * fault_items > 2 * prior_sum
    AND local_day >= (SELECT min({sql.LOCAL_DAY}) + 7 FROM status_updates)
"""
