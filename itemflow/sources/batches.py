"""Incremental batch outputs stored as plain Parquet folders.

Each batch is written once, to ``batch=N/attempt=ID``, and is visible only after it is committed.
Writes are idempotent, so a stream can safely replay a batch after a crash. Assumes one writer at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemflow.plans.latest import get_latest_per_key
from itemflow.sources.buckets import (
    BucketedScan,
    read_bucketed_folder,
    write_bucketed_folder,
)
from itemflow.sources.folders import (
    list_child_names,
    find_committed_attempt,
    get_folder_size_bytes,
    make_folder,
    join_path,
    write_once,
)
from itemflow.sources.tables import create_empty_df

BATCHES_PER_SNAPSHOT = 16
# Rewrite a table only once the changes since its last snapshot reach this fraction of the snapshot's size.
MIN_CHANGED_SHARE = 1 / 8

_SEQ_RANGE = "_seq_range"
_CHANGE_ORDER = ("batch", "is_live")


class BatchLog:
    """An append-only table of numbered batches, optionally partitioned by the ``split_by`` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.split_by = split_by
        self._schema = StructType.fromDDL(f"{schema}, batch bigint, attempt string")
        self.columns = self._schema.names[:-2]
        # Committed batches are immutable, so their paths and listings can be cached.
        self._folders: dict[int, str] = {}
        self._contents: dict[int, list[str]] = {}
        # No other writer can add a batch up to the last one written here, so earlier batch IDs are listed only once.
        self._past: set[int] = set()
        self._past_ends = -1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        self._folders[batch_id] = write_once(
            self.spark,
            join_path(self.path, f"batch={batch_id}"),
            lambda attempt_path: self._store(
                df.selectExpr(*self.columns), attempt_path
            ),
        )
        self.move_on(batch_id)
        self._past.add(batch_id)

    def move_on(self, batch_id: int) -> None:
        """Advance the writer's high-water mark past ``batch_id``, whether or not that batch was written."""
        if batch_id > self._past_ends:
            self._past = self._listed()
        self._past_ends = max(self._past_ends, batch_id + 1)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """:meth:`write` a batch and read it back for use in downstream steps."""
        self.write(batch_id, df)
        return self.batch(batch_id)

    def numbers(self, before: int | None = None, after: int = -1) -> Iterator[int]:
        """Yield the IDs of committed batches strictly between ``after`` and ``before``, newest first."""
        is_cached = before is not None and before <= self._past_ends
        for batch_id in sorted(
            self._past if is_cached else self._listed(), reverse=True
        ):
            if (
                batch_id > after
                and (before is None or batch_id < before)
                and self._folder(batch_id)
            ):
                yield batch_id

    def last_number(self, before: int | None = None) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next(self.numbers(before), -1)

    def read(
        self, before: int | None = None, after: int = -1, numbered: bool = False
    ) -> DataFrame:
        """Read the batches selected by :meth:`numbers`; ``numbered`` adds the ``batch`` column."""
        return self.batches(self.numbers(before, after), numbered)

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it is not committed."""
        return self.batches([batch_id])

    def batches(self, batch_ids: Iterable[int], numbered: bool = False) -> DataFrame:
        """Read the given batches, skipping any that are not committed."""
        return self._scan(
            [folder for batch_id in batch_ids if (folder := self._folder(batch_id))],
            numbered,
        )

    def read_split(self, partition_values: Iterable[int], before: int) -> DataFrame:
        """Read the given ``split_by`` partitions, with the ``batch`` column. No others are scanned or listed."""
        partition_names = {f"{self.split_by}={value}" for value in partition_values}
        folders = [
            join_path(self._folder(batch_id), name)
            for batch_id in self.numbers(before)
            for name in partition_names.intersection(self._names(batch_id))
        ]
        return self._scan(folders, numbered=True)

    def seq_ranges(self, before: int) -> dict[int, tuple[int, int]]:
        """Return the min and max ``seq`` of each non-empty batch, computed once and saved as a marker in its folder."""
        ranges = {}
        for batch_id in self.numbers(before):
            marker = next(
                (name for name in self._names(batch_id) if name.startswith(_SEQ_RANGE)),
                None,
            )
            if marker is None:
                bounds = self.batch(batch_id).agg(F.min("seq"), F.max("seq")).first()
                marker = "_".join(
                    [_SEQ_RANGE, *(str(bound) for bound in bounds if bound is not None)]
                )
                make_folder(self.spark, join_path(self._folder(batch_id), marker))
                self._names(batch_id).append(marker)
            if bounds := marker.removeprefix(_SEQ_RANGE).split("_")[1:]:
                ranges[batch_id] = int(bounds[0]), int(bounds[1])
        return ranges

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total size in bytes of the given batches, skipping any that are not committed."""
        return sum(
            get_folder_size_bytes(self.spark, folder)
            for batch_id in batch_ids
            if (folder := self._folder(batch_id))
        )

    def _listed(self) -> set[int]:
        name_parts = (
            name.partition("batch=") for name in list_child_names(self.spark, self.path)
        )
        return {int(digits) for _, separator, digits in name_parts if separator}

    def _store(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, partitionBy=self.split_by)

    def _names(self, batch_id: int) -> list[str]:
        if batch_id not in self._contents:
            self._contents[batch_id] = list_child_names(
                self.spark, self._folder(batch_id)
            )
        return self._contents[batch_id]

    def _folder(self, batch_id: int) -> str | None:
        if batch_id not in self._folders:
            if folder := find_committed_attempt(
                self.spark, join_path(self.path, f"batch={batch_id}")
            ):
                self._folders[batch_id] = folder
        return self._folders.get(batch_id)

    def _scan(self, folders: list[str], numbered: bool = False) -> DataFrame:
        if folders:
            df = (
                self.spark.read.schema(self._schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        else:
            df = create_empty_df(self.spark, self._schema)
        return df.selectExpr(*self.columns, *(["batch"] if numbered else []))


class _SortedLog(BatchLog):
    """A log whose batches are sorted and usually ``bucketed`` by key, and are read one at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucketed: bool,
    ):
        super().__init__(spark, path, schema)
        self.key, self.bucketed = key, bucketed
        self._open = lru_cache(maxsize=1)(
            lambda folder: read_bucketed_folder(spark, folder, schema, key)
        )

    def buckets(self, batch_id: int) -> BucketedScan:
        """Return a scan of one batch, which is empty if the batch is not committed."""
        folder = self._folder(batch_id)
        return self._open(folder) if folder else BucketedScan(self.batch(batch_id))

    def _store(self, df: DataFrame, folder: str) -> None:
        if self.bucketed:
            write_bucketed_folder(df, folder, self.key)
        else:
            super()._store(df.sortWithinPartitions(*self.key), folder)


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch publishes a new version.

    A batch writes only its changed rows, which readers merge with the latest snapshot. Changes are periodically
    compacted into one overlay, or into a new snapshot once they are large, so small batches never rewrite a large
    table. Snapshots are ``bucketed`` by key, so a batch never shuffles them and reads only the buckets for its keys.
    Disable bucketing for tables that are read by key range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = ("item_id",),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        bucketed: bool = True,
    ):
        self.key = list(key)
        self.batches_per_snapshot = batches_per_snapshot
        change_schema = f"{schema}, is_live boolean"
        self._snapshots = _SortedLog(
            spark, join_path(path, "snapshots"), schema, key, bucketed
        )
        self._overlays = _SortedLog(
            spark, join_path(path, "overlays"), change_schema, key, bucketed
        )
        self._changes = BatchLog(spark, join_path(path, "changes"), change_schema)

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as version 0, unless that version already exists."""
        self._snapshots.write(0, df)

    def version(self) -> int:
        """Return the latest committed version number."""
        return max(self._changes.last_number(), 0)

    def publish(
        self, version: int, upserts: DataFrame, removals: DataFrame | None = None
    ) -> None:
        """Commit one new version that deletes the keys in ``removals`` and then applies ``upserts``."""
        changes = upserts.withColumn("is_live", F.lit(True))
        if removals is not None:
            tombstones = removals.select(*self.key, F.lit(False).alias("is_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(version, changes)
        compacted_logs = self._snapshots, self._overlays
        for log in compacted_logs:
            log.move_on(version)
        if (
            version - max(log.last_number(version + 1) for log in compacted_logs)
            >= self.batches_per_snapshot
        ):
            self._merge(version)

    def upserts(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._changes.batch(version).where("is_live").drop("is_live")

    def snapshot(self, before: int, keys: DataFrame) -> DataFrame:
        """Read at least the rows matching ``keys`` from the latest snapshot below ``before``, without later changes."""
        return self._layers(before, keys)[0]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest one below ``before``."""
        snapshot, changes = self._layers(before)
        if changes is None:
            return snapshot
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(self._resolve(changes)).selectExpr(
            *snapshot.columns
        )

    def matching(
        self, lookup_df: DataFrame, before: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Inner join the result of :meth:`read` with ``lookup_df``, whose keys must be unique.

        Only the buckets for those keys are read, and they are not shuffled. Finding them evaluates ``lookup_df``
        an extra time, unless ``keys`` provides a cheaper DataFrame containing all of its keys.
        """
        snapshot, changes = self._layers(before, lookup_df if keys is None else keys)
        snapshot_matches = snapshot.join(lookup_df, self.key)
        if changes is None:
            return snapshot_matches
        base_rows = snapshot_matches.selectExpr("*", "-1L AS batch", "true AS is_live")
        return self._resolve(base_rows.unionByName(changes.join(lookup_df, self.key)))

    def _numbers(self, before: int | None) -> tuple[int, list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, its latest overlay (if any) and the subsequent changes."""
        snapshot_id = self._snapshots.last_number(before)
        overlay_id = self._overlays.last_number(before)
        change_ids = list(
            self._changes.numbers(before, after=max(snapshot_id, overlay_id))
        )
        return snapshot_id, [overlay_id] if overlay_id > snapshot_id else [], change_ids

    def _layers(
        self, before: int | None, keys: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and any later changes, optionally pruned to data that may match ``keys``."""

        def prune(layer: BucketedScan) -> tuple[DataFrame, Column]:
            return (
                (layer.rows, F.lit(True))
                if keys is None
                else layer.around(keys.select(*self.key))
            )

        snapshot_id, overlay_ids, change_ids = self._numbers(before)
        snapshot, key_filter = prune(self._snapshots.buckets(snapshot_id))
        changes = [
            prune(self._overlays.buckets(batch_id))[0].withColumn(
                "batch", F.lit(batch_id)
            )
            for batch_id in overlay_ids
        ]
        changes += (
            [self._changes.batches(change_ids, numbered=True)] if change_ids else []
        )
        return snapshot.where(key_filter), (
            reduce(DataFrame.unionByName, changes).where(key_filter)
            if changes
            else None
        )

    def _merge(self, version: int) -> None:
        snapshot_id, overlay_ids, change_ids = self._numbers(version + 1)
        changed_bytes = self._overlays.size(overlay_ids) + self._changes.size(
            change_ids
        )
        if changed_bytes >= MIN_CHANGED_SHARE * self._snapshots.size([snapshot_id]):
            self._snapshots.write(version, self.read(version + 1))
        else:
            self._overlays.write(
                version,
                get_latest_per_key(
                    self._layers(version + 1)[1], self.key, _CHANGE_ORDER
                ),
            )

    def _resolve(self, changes: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(changes, self.key, _CHANGE_ORDER)
            .where("is_live")
            .drop("batch", "is_live")
        )
