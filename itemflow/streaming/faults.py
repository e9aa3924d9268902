"""Streaming jobs that track open faults and whether fault reports were followed up in time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.clock import MINUTE, epoch_micros, interval
from itemflow.functions.status import FAULT
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import saved
from itemflow.plans.measures import last_non_null
from itemflow.plans.pruning import build_key_pushdown_filter
from itemflow.sources.batches import BatchLog, KeyedTable
from itemflow.sources.folders import join_path
from itemflow.streaming.job import (
    StreamJob,
    to_epoch_day,
    get_nearby_epoch_days,
    deduplicate_against_log,
)

FOLLOW_UP_WINDOW_MICROS = 15 * MINUTE

_EVENT_SCHEMA = "seq bigint, item_id string, ts timestamp_ntz"
_CLEARED_SCHEMA = "item_id string, cleared_seq bigint, has_moved boolean"
_OPEN_SCHEMA = (
    "item_id string, name string, image string, since_seq bigint, since_ts timestamp_ntz, report_count bigint, "
    "last_seq bigint"
)
_FAULT_RUN_COLUMNS = ("item_id", "since_seq", "since_ts", "report_count", "last_seq")


def _is_open(seq_col: str) -> Column:
    return F.col("cleared_seq").isNull() | (F.col(seq_col) > F.col("cleared_seq"))


class OpenFaultStream(StreamJob):
    """Maintain ``open``, the stored items currently reported as faulty and when each fault began.

    An item's open run consists of its fault reports after ``cleared_seq``, its latest non-fault update.
    New reports extend the run, and a later non-fault update closes it. History is read only when a late
    non-fault update falls in the middle of a run: the rest of that run is then recomputed from ``reports``.
    """

    feeds = ("status_updates",)

    def __init__(self, spark: SparkSession, out_dir: str, items: DataFrame):
        super().__init__(spark, out_dir)
        self.stored = items
        self.known = KeyedTable(
            spark,
            join_path(out_dir, "known"),
            "item_id string, name string, image string",
        )
        self.reports = BatchLog(spark, join_path(out_dir, "reports"), _EVENT_SCHEMA)
        self.cleared = KeyedTable(spark, join_path(out_dir, "cleared"), _CLEARED_SCHEMA)
        self.open = KeyedTable(spark, join_path(out_dir, "open"), _OPEN_SCHEMA)

    def prepare(self) -> None:
        self.known.start_from(self.stored)

    def process(self, batch: DataFrame, version: int) -> None:
        faults = batch.where(F.col("status") == FAULT).select(*self.reports.columns)
        self.reports.write(
            version,
            deduplicate_against_log(faults, self.reports, version).sortWithinPartitions(
                "item_id"
            ),
        )
        self.cleared.publish(version, self._cleared_after(batch, version))

        affected = self.cleared.upserts(version)
        existing_runs = saved(self.open.matching(affected, version), "open-runs")
        ongoing_runs = existing_runs.where(_is_open("since_seq")).select(
            *_FAULT_RUN_COLUMNS
        )
        runs = (
            self._reports_to_count(
                self.recent_reports(existing_runs, version), affected
            )
            .union(ongoing_runs)
            .groupBy("item_id")
            .agg(
                F.min("since_seq").alias("since_seq"),
                F.min_by("since_ts", "since_seq").alias("since_ts"),
                F.sum("report_count").alias("report_count"),
                F.max("last_seq").alias("last_seq"),
            )
        )
        self.open.publish(
            version,
            self.known.matching(runs, version, affected),
            removals=affected.where("has_moved"),
        )

    def _cleared_after(self, batch: DataFrame, version: int) -> DataFrame:
        cleared_seq = F.greatest("cleared_seq", "cleared_in_batch")
        return (
            batch.groupBy("item_id")
            .agg(
                F.max(F.when(F.col("status") != FAULT, F.col("seq"))).alias(
                    "cleared_in_batch"
                )
            )
            .join(
                self.cleared.matching(batch.select("item_id").distinct(), version),
                "item_id",
                "left",
            )
            .withColumns(
                {
                    "has_moved": ~cleared_seq.eqNullSafe(F.col("cleared_seq")),
                    "cleared_seq": cleared_seq,
                }
            )
        )

    def recent_reports(self, existing_runs: DataFrame, version: int) -> DataFrame:
        """Return this batch's reports, plus earlier reports for open runs split by a new ``cleared_seq``.

        Only batches that overlap the rest of those runs are read, with an item filter pushed down to the scan.
        """
        new_reports = self.reports.batch(version)
        split_runs = existing_runs.where(~_is_open("since_seq") & _is_open("last_seq"))
        lower, upper = split_runs.agg(F.min("cleared_seq"), F.max("last_seq")).first()
        if lower is None:
            return new_reports
        ranges = self.reports.seq_ranges(version)
        keys = split_runs.select("item_id")
        history = self.reports.batches(
            n for n, (first, last) in ranges.items() if lower < last and first <= upper
        )
        return new_reports.unionByName(
            KeyedLog.of(history.where(build_key_pushdown_filter(keys)))
            .join(keys, "left_semi")
            .rows()
        )

    def _reports_to_count(self, reports: DataFrame, affected: DataFrame) -> DataFrame:
        """Convert each open report into a single-report run for aggregation."""
        open_reports = (
            KeyedLog.of(reports).join(affected, "inner").where(_is_open("seq")).rows()
        )
        return open_reports.selectExpr("item_id", "seq", "ts", "1L", "seq").toDF(
            *_FAULT_RUN_COLUMNS
        )

    def result(self) -> DataFrame:
        return self.open.read().drop("last_seq")


class FaultFollowUpStream(StreamJob):
    """Maintain ``follow_ups``, which matches each fault report to its item's first fetch in the follow-up window.

    A range join would pair every fault on a hot key with every nearby fetch. Instead, faults and fetches
    are scanned in descending time order, so the next fetch is the last one seen. Each batch reprocesses
    only the ``events`` for its own items, in the day partitions within one window of its timestamps.
    """

    feeds = ("status_updates", "fetch_requests")

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        window_micros: int = FOLLOW_UP_WINDOW_MICROS,
    ):
        super().__init__(spark, out_dir)
        self.window_micros = window_micros
        self.events = BatchLog(
            spark,
            join_path(out_dir, "events"),
            f"{_EVENT_SCHEMA}, day bigint",
            split_by="day",
        )
        self.follow_ups = KeyedTable(
            spark,
            join_path(out_dir, "follow_ups"),
            f"{_EVENT_SCHEMA}, first_fetch_ts timestamp_ntz",
            key=["seq"],
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union faults and fetches into one event stream, in which fetches have a null ``seq``."""
        updates, fetches = streams
        faults = updates.where(F.col("status") == FAULT).select("seq", "item_id", "ts")
        return faults.unionByName(
            fetches.select("item_id", "ts"), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, version: int) -> None:
        window = interval(self.window_micros)
        ts = F.col("ts")
        is_fetch = F.col("seq").isNull()
        events_by_day = (
            batch.distinct()
            .withColumn("day", to_epoch_day(epoch_micros(ts)))
            .hint("rebalance", "day")
        )
        new_events = self.events.append(version, events_by_day)
        nearby_events = self.near(new_events, version + 1).withColumn(
            "countdown", -epoch_micros(ts)
        )

        # On timestamp ties, a fetch's null seq sorts first, so a simultaneous fault still matches it.
        reversed_log = KeyedLog.of(nearby_events, order=["countdown", "seq"])
        is_in_window = F.col("fetch.ts") <= ts + window
        needs_upsert = (F.col("batch") == version) | (
            is_in_window & (F.col("fetch.batch") == version)
        )
        changed = (
            reversed_log.join(new_events.select("item_id").distinct(), "left_semi")
            .scan(fetch=last_non_null(F.when(is_fetch, F.struct("ts", "batch"))))
            .where(~is_fetch & needs_upsert)
            .rows()
        )
        self.follow_ups.publish(
            version,
            changed.withColumn(
                "first_fetch_ts", F.when(is_in_window, F.col("fetch.ts"))
            ),
        )

    def near(self, events: DataFrame, version: int) -> DataFrame:
        """Read events logged before ``version`` from the day partitions within one window of the given events."""
        return self.events.read_split(
            get_nearby_epoch_days(events, self.window_micros), version
        )

    def result(self) -> DataFrame:
        return self.follow_ups.read().withColumn(
            "was_seen", F.col("first_fetch_ts").isNotNull()
        )
