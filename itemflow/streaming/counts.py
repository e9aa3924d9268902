"""Streaming jobs that update counts incrementally with each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.clock import HOUR, floor_to
from itemflow.functions.status import status_class
from itemflow.sources.batches import BatchLog, KeyedTable
from itemflow.sources.folders import join_path
from itemflow.streaming.items import join_newer_updates
from itemflow.streaming.job import StreamJob, deduplicate_against_log

_STATUS_SCHEMA = "item_id string, status string, last_seq bigint, before struct<status: string, last_seq: bigint>"
_TOTAL_SCHEMA = "status string, item_count bigint, updated_count bigint"
_COUNTED_SCHEMA = "seq bigint, ts timestamp_ntz, status_class string"
_HOUR_SCHEMA = "hour_start timestamp_ntz, status_class string, update_count bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


class StatusTotalsStream(StreamJob):
    """Maintain ``totals``, the item count per status value, from a stream of status updates.

    Each changed item decrements the count for its old status and increments the count for its new one.
    The full table is aggregated only once, at startup, and the totals always sum to its row count.
    """

    feeds = ("status_updates",)

    def __init__(self, spark: SparkSession, out_dir: str, items: DataFrame):
        super().__init__(spark, out_dir)
        self.stored = items
        self.statuses = KeyedTable(
            spark, join_path(out_dir, "statuses"), _STATUS_SCHEMA
        )
        self.totals = BatchLog(spark, join_path(out_dir, "totals"), _TOTAL_SCHEMA)

    def prepare(self) -> None:
        initial_statuses = self.stored.select(
            "item_id", "status", F.lit(None).cast("bigint").alias("last_seq")
        )
        self.statuses.start_from(
            initial_statuses.withColumn("before", F.struct("status", "last_seq"))
        )
        count_exprs = F.count("*").alias("item_count"), F.count("last_seq").alias(
            "updated_count"
        )
        self.totals.write(0, initial_statuses.groupBy("status").agg(*count_exprs))

    def process(self, batch: DataFrame, version: int) -> None:
        changed = join_newer_updates(self.statuses, batch, version).select(
            "item_id",
            "update.status",
            F.col("update.seq").alias("last_seq"),
            F.struct("status", "last_seq").alias("before"),
        )
        self.statuses.publish(version, changed)
        upserts = self.statuses.upserts(version)
        increments = upserts.select("status", F.lit(1), F.lit(1))
        decrements = upserts.select(
            "before.status",
            F.lit(-1),
            F.when(F.col("before.last_seq").isNull(), 0).otherwise(-1),
        )
        totals = (
            self.totals.batch(version - 1)
            .union(increments)
            .union(decrements)
            .groupBy("status")
            .agg(
                F.sum("item_count").alias("item_count"),
                F.sum("updated_count").alias("updated_count"),
            )
        )
        self.totals.write(version, totals.where(F.col("item_count") > 0))

    def result(self) -> DataFrame:
        return self.totals.batch(self.totals.last_number())


class HourlyUpdatesStream(StreamJob):
    """Maintain ``hours``, the update count per UTC hour and status class, counting late rows by event time."""

    feeds = ("status_updates",)

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.counted = BatchLog(spark, join_path(out_dir, "counted"), _COUNTED_SCHEMA)
        self.hours = KeyedTable(
            spark,
            join_path(out_dir, "hours"),
            _HOUR_SCHEMA,
            key=["hour_start", "status_class"],
        )

    def process(self, batch: DataFrame, version: int) -> None:
        classified = batch.select(
            "seq", "ts", status_class(F.col("status")).alias("status_class")
        )
        increments = self.counted.append(
            version, deduplicate_against_log(classified, self.counted, version)
        ).select(
            floor_to(F.col("ts"), HOUR).alias("hour_start"),
            "status_class",
            F.lit(1).alias("update_count"),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(True).alias("is_new"),
        )
        counts = (
            increments.unionByName(self.hours.read(version), allowMissingColumns=True)
            .groupBy(*self.hours.key)
            .agg(
                F.sum("update_count").alias("update_count"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.bool_or("is_new").alias("has_changed"),
            )
        )
        self.hours.publish(version, counts.where("has_changed"))

    def result(self) -> DataFrame:
        return self.hours.read()
