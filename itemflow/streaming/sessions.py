"""Sessionize each item's status updates into inspection sessions separated by an inactivity gap."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.functions.clock import DAY, MINUTE, epoch_micros, floor_to, interval
from itemflow.functions.status import FAULT
from itemflow.schemas import STATUS_UPDATE_SCHEMA
from itemflow.sources.batches import BatchLog, KeyedTable
from itemflow.sources.folders import join_path
from itemflow.streaming.job import (
    StreamJob,
    get_nearby_epoch_days,
    deduplicate_against_log,
)

SESSION_GAP_MICROS = 30 * MINUTE

_SESSION_KEY = ("first_ts", "item_id")
_SESSION_SCHEMA = (
    "item_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, update_count bigint, fault_count bigint, "
    "closing struct<seq: bigint, status: string>"
)


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.groupBy("item_id", group_key.alias("_group"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("update_count").alias("update_count"),
            F.sum("fault_count").alias("fault_count"),
            F.max_by("closing", F.struct("last_ts", "closing.seq")).alias("closing"),
        )
        .drop("_group")
    )


def build_partial_sessions(updates: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate deduplicated updates into one partial session per item and time bucket.

    The bucket width equals the gap, so a bucket's updates always share a session. Aggregating before
    the shuffle limits even the hottest key to one row per time bucket.
    """
    single_update_sessions = updates.select(
        "item_id",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("update_count"),
        (F.col("status") == FAULT).cast("int").alias("fault_count"),
        F.struct("seq", "status").alias("closing"),
    )
    return _aggregate_sessions(
        single_update_sessions, floor_to(F.col("first_ts"), gap_micros)
    )


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each item's partial or complete sessions that overlap or are at most ``gap_micros`` apart."""
    item_window = Window.partitionBy("item_id").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sessions.withColumn(
        "opens", F.col("first_ts") > max_previous_end + interval(gap_micros)
    ).withColumn("session_no", F.count_if("opens").over(item_window))
    return _aggregate_sessions(numbered, F.col("session_no"))


def _overlaps_periods(periods: list[list[int]]) -> Column:
    """Build a predicate for sessions overlapping any day range, as a balanced OR tree that pushes down to the scan."""
    if len(periods) > 1:
        return _overlaps_periods(periods[::2]) | _overlaps_periods(periods[1::2])
    if not periods:
        return F.lit(False)
    return (F.col("last_micros") >= periods[0][0] * DAY) & (
        F.col("first_micros") < (periods[0][-1] + 1) * DAY
    )


class SessionStream(StreamJob):
    """Maintain a table of inspection ``sessions`` with the closing status of each.

    Sessions are never final, because a late update can extend one or merge two. Each batch reads its items'
    sessions on days within one gap of its timestamps, merges in the new updates and publishes the result.
    """

    feeds = ("status_updates",)

    def __init__(
        self, spark: SparkSession, out_dir: str, gap_micros: int = SESSION_GAP_MICROS
    ):
        super().__init__(spark, out_dir)
        self.gap_micros = gap_micros
        self.updates = BatchLog(
            spark, join_path(out_dir, "updates"), STATUS_UPDATE_SCHEMA
        )
        # Parquet data skipping uses statistics for integers but not timestamps, so store the bounds as both.
        schema = f"{_SESSION_SCHEMA}, first_micros bigint, last_micros bigint"
        self.sessions = KeyedTable(
            spark, join_path(out_dir, "sessions"), schema, _SESSION_KEY, bucketed=False
        )

    def process(self, batch: DataFrame, version: int) -> None:
        new_updates = self.updates.append(
            version, deduplicate_against_log(batch, self.updates, version)
        )
        candidate_sessions = self.near(new_updates, version)
        merged = merge_sessions(
            build_partial_sessions(new_updates, self.gap_micros).unionByName(
                candidate_sessions
            ),
            self.gap_micros,
        )
        micros_columns = {
            f"{bound}_micros": epoch_micros(F.col(f"{bound}_ts"))
            for bound in ("first", "last")
        }
        self.sessions.publish(
            version, merged.withColumns(micros_columns), candidate_sessions
        )

    def near(self, updates: DataFrame, version: int) -> DataFrame:
        """Return the sessions published before ``version`` that these updates might extend or merge."""
        day_groups = groupby(
            enumerate(get_nearby_epoch_days(updates, self.gap_micros)),
            lambda indexed_day: indexed_day[1] - indexed_day[0],
        )
        return (
            self.sessions.read(version)
            .where(
                _overlaps_periods(
                    [[day for _, day in group] for _, group in day_groups]
                )
            )
            .join(updates.select("item_id").distinct(), "item_id", "left_semi")
            .drop("first_micros", "last_micros")
        )

    def result(self) -> DataFrame:
        sessions = self.sessions.read().withColumn(
            "closing_status", F.col("closing.status")
        )
        return sessions.drop("closing", "first_micros", "last_micros")
