"""Streaming jobs that maintain item tables. Results do not depend on batch boundaries or delivery order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemflow.operators.mutations import (
    get_latest_updates,
    status_update_columns_from_struct,
)
from itemflow.operators.seeds import (
    ENTRY_ORDER,
    ENTRY_SCHEMA,
    SEEDED_ROW_SCHEMA,
    TABLE_KEY,
    select_accepted_entries,
    select_rejected_entries,
    parse_seed_entries,
)
from itemflow.plans.latest import get_latest_per_key
from itemflow.plans.materialize import saved
from itemflow.plans.spread import spread
from itemflow.schemas import ITEM_COLUMNS, ITEM_SCHEMA, VALUE_COLUMNS
from itemflow.sources.batches import BatchLog, KeyedTable
from itemflow.sources.folders import join_path
from itemflow.sources.seed_files import (
    MATCH_ALL_GLOB,
    passed_over_files,
    watch_seed_folder,
)
from itemflow.streaming.job import StreamJob

BATCHES_PER_RESCAN = 64


def join_newer_updates(
    table: KeyedTable, updates: DataFrame, version: int
) -> DataFrame:
    """Join table rows to their latest ``update``, keeping those where it is newer than ``last_seq``.

    Stale and redelivered updates are filtered out because their ``seq`` does not exceed the row's.
    """
    is_newer = F.col("last_seq").isNull() | (F.col("update.seq") > F.col("last_seq"))
    return table.matching(get_latest_updates(updates), version).where(is_newer)


class StatusUpdateStream(StreamJob):
    """Maintain the ``items`` table from a stream of status updates."""

    feeds = ("status_updates",)

    def __init__(self, spark: SparkSession, out_dir: str, items: DataFrame):
        super().__init__(spark, out_dir)
        self.stored = items
        self.table = KeyedTable(
            spark, join_path(out_dir, "items"), f"{ITEM_SCHEMA}, last_seq bigint"
        )

    def prepare(self) -> None:
        self.table.start_from(
            self.stored.withColumn("last_seq", F.lit(None).cast("bigint"))
        )

    def process(self, batch: DataFrame, version: int) -> None:
        changed = join_newer_updates(self.table, batch, version)
        self.table.publish(
            version,
            changed.withColumns(
                {
                    **status_update_columns_from_struct("update"),
                    "last_seq": F.col("update.seq"),
                }
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*ITEM_COLUMNS)


def stream_status_updates(
    items: DataFrame,
    updates: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a :class:`StatusUpdateStream` on a streaming DataFrame of updates from any source."""
    return StatusUpdateStream(items.sparkSession, path, items).start(
        updates, checkpoint=checkpoint, every=every
    )


class PutAndUpdateStream(StreamJob):
    """Maintain the ``items`` table from two independent streams: puts and status updates.

    Spark's state store holds the latest put and latest update per key. An update for a key that does
    not exist yet stays in state and is applied when a put creates the key.
    """

    feeds = ("item_puts", "status_updates")

    def __init__(self, spark: SparkSession, out_dir: str, items: DataFrame):
        super().__init__(spark, out_dir)
        self.stored = items
        self.table = KeyedTable(spark, join_path(out_dir, "items"), ITEM_SCHEMA)

    def prepare(self) -> None:
        self.table.start_from(self.stored)

    def combine(self, *streams: DataFrame) -> DataFrame:
        puts, updates = streams
        mutations = puts.select(
            "item_id", F.struct("seq", *VALUE_COLUMNS).alias("put")
        ).unionByName(
            updates.select("item_id", F.struct("seq", "status", "ts").alias("update")),
            allowMissingColumns=True,
        )
        return (
            mutations.dropna(subset="item_id")
            .groupBy("item_id")
            .agg(
                F.max_by("put", "put.seq").alias("put"),
                F.max_by("update", "update.seq").alias("update"),
            )
        )

    def process(self, batch: DataFrame, version: int) -> None:
        # Spark commits state while a batch is evaluated, so materialize it exactly once, even on replay.
        mutations = saved(batch, "writes")
        update_since_put = F.when(
            F.col("update.seq") >= F.col("put.seq"), F.col("update")
        )
        replaced = mutations.where("put IS NOT NULL").select(
            "item_id", "put.*", update_since_put.alias("update")
        )
        updated = self.table.matching(
            mutations.where("put IS NULL").drop("put"), version
        )
        self.table.publish(
            version,
            replaced.drop("seq")
            .unionByName(updated)
            .withColumns(status_update_columns_from_struct("update")),
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class _WatchedDirectory:
    """A watched folder and the version at which it is next rescanned for files that Spark skips."""

    folder: str
    name_filter: str
    batches_per_sweep: int
    next_sweep: int = 0


class SeedStream(StreamJob):
    """Load seed documents as they arrive and upsert the entries for every target table into ``tables``.

    An entry replaces a row only if its file path and position sort later, regardless of arrival order.
    ``entries`` logs the outcome for each file, with quarantined records in its ``outcome=rejected`` partitions.
    """

    feeds = ("bulk_files",)

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.tables = KeyedTable(
            spark, join_path(out_dir, "tables"), SEEDED_ROW_SCHEMA, TABLE_KEY
        )
        self.entries = BatchLog(
            spark, join_path(out_dir, "entries"), ENTRY_SCHEMA, split_by="outcome"
        )
        self._passed_over = KeyedTable(
            spark, join_path(out_dir, "passed_over"), "file_path string", ["file_path"]
        )
        self._watch: _WatchedDirectory | None = None

    def watch(
        self,
        folder: str,
        checkpoint: str,
        every: str | None = None,
        name_filter: str = MATCH_ALL_GLOB,
        batches_per_sweep: int = BATCHES_PER_RESCAN,
    ) -> StreamingQuery:
        """Call :meth:`start` on a folder of JSON files, also reporting each empty or hidden file once.

        Spark skips these files, so finding them requires a full rescan of the folder. To limit the cost, rescans run
        only on the first batch after a start, every ``batches_per_sweep`` batches after that, and on any batch
        triggered solely by empty files.
        """
        self._watch = _WatchedDirectory(folder, name_filter, batches_per_sweep)
        return self.start(
            watch_seed_folder(self.spark, folder, name_filter),
            checkpoint=checkpoint,
            every=every,
        )

    def _log_entries(self, batch: DataFrame, version: int) -> DataFrame:
        files = spread(batch, "file_path")
        watched_dir = self._watch
        if watched_dir is None or (
            version < watched_dir.next_sweep and not batch.select("file_path").isEmpty()
        ):
            return self.entries.append(version, parse_seed_entries(files))
        skipped_files = passed_over_files(
            batch.sparkSession, watched_dir.folder, watched_dir.name_filter
        )
        unreported_files = skipped_files.join(
            self._passed_over.read(version), "file_path", "left_anti"
        )
        entries = self.entries.append(
            version, parse_seed_entries(files.unionByName(unreported_files))
        )
        self._passed_over.publish(
            version, select_rejected_entries(entries).where(F.col("entry_no").isNull())
        )
        watched_dir.next_sweep = version + watched_dir.batches_per_sweep
        return entries

    def process(self, batch: DataFrame, version: int) -> None:
        key = self.tables.key
        sort_key = F.struct(*ENTRY_ORDER)
        entries = self._log_entries(batch, version)
        accepted = select_accepted_entries(entries)
        existing = self.tables.matching(
            accepted.select(*key).distinct(), version
        ).select(*key, sort_key.alias("held"))
        puts = get_latest_per_key(accepted, key, ENTRY_ORDER).join(
            existing, key, "left"
        )
        self.tables.publish(
            version, puts.where(F.col("held").isNull() | (sort_key > F.col("held")))
        )

    def result(self) -> DataFrame:
        return self.tables.read().drop("entry_no")

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected files and entries with their rejection reasons."""
        return select_rejected_entries(self.entries.read()).distinct()
