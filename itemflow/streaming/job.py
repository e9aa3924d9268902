"""Base class and helpers for streaming jobs: input feeds, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemflow.functions.clock import DAY, epoch_micros
from itemflow.plans.slices import find_non_empty_ranges
from itemflow.schemas import TABLE_SCHEMAS
from itemflow.sources.batches import BatchLog
from itemflow.sources.folders import (
    UNLIMITED_FILE_AGE_OPTIONS,
    list_child_names,
    exists,
    make_folder,
    join_path,
)

_STARTED_MARKER = "_started"


class StreamJob(ABC):
    """Base class for jobs that write a numbered version of their outputs under ``out_dir`` per micro-batch.

    Version 0 is the initial state. A batch reads only earlier versions and writes each output once,
    so replays are idempotent: after a crash, only the missing outputs are written.
    ``feeds`` names the job's input logs, which determines their schemas.
    """

    feeds: ClassVar[tuple[str, ...]]
    # Whether the feeds share one sequence and must be delivered in sync.
    feeds_share_seq: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def prepare(self) -> None:
        """Write version 0 of the outputs that do not start empty."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams, one per feed, into the stream whose batches are passed to :meth:`process`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process a micro-batch and publish the given version of the outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest committed version of the main output. Safe to read while the job is running."""

    def start(
        self, *streams: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on streams from any source, one per feed.

        If ``every`` is a trigger interval, such as ``"5 minutes"``, the query keeps running. Otherwise
        it processes all available data and stops.
        """
        started_marker = join_path(self.out_dir, _STARTED_MARKER)
        if exists(self.spark, started_marker) and not list_child_names(
            self.spark, join_path(checkpoint, "offsets")
        ):
            # Batch IDs would restart from zero, so new batches would be mistaken for replays.
            raise ValueError(
                f"{self.out_dir} was written with another checkpoint than {checkpoint}"
            )
        self.prepare()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            make_folder(self.spark, started_marker)
            self.process(batch, batch_id + 1)

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.combine(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )

    def follow(
        self,
        *sources: str,
        checkpoint: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Call :meth:`start` on folders of incoming Parquet files, one per feed."""
        rate_limit = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        streams = [
            self.spark.readStream.schema(TABLE_SCHEMAS[feed])
            .options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit)
            .parquet(source)
            for feed, source in zip(self.feeds, sources, strict=True)
        ]
        return self.start(*streams, checkpoint=checkpoint, every=every)


def to_epoch_day(micros: Column) -> Column:
    """Convert epoch microseconds to UTC days since 1970-01-01."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(DAY)), F.lit(DAY))


def get_nearby_epoch_days(df: DataFrame, window_micros: int) -> list[int]:
    """Return the sorted epoch days within ``window_micros`` of any row's ``ts``.

    The collected result is bounded by the number of calendar days. A late row adds only its own days
    to what a batch reads, not all the history since then.
    """
    micros = epoch_micros(F.col("ts"))
    days = F.explode(
        F.sequence(
            to_epoch_day(micros - window_micros), to_epoch_day(micros + window_micros)
        )
    )
    return sorted(day for (day,) in df.select(days).distinct().collect())


def get_processed_seqs(batch: DataFrame, log: BatchLog, version: int) -> DataFrame:
    """Return the ``seq`` values from earlier batches of the log that this batch might duplicate.

    ``seq`` follows arrival order, so each batch covers a narrow range. Only batches whose range
    contains a ``seq`` from this batch are read, regardless of their age.
    """
    ranges = log.seq_ranges(version)
    return log.batches(find_non_empty_ranges(batch, F.col("seq"), ranges)).select("seq")


def deduplicate_against_log(df: DataFrame, log: BatchLog, version: int) -> DataFrame:
    """Return the distinct rows whose ``seq`` does not appear in an earlier batch of the log."""
    return df.distinct().join(get_processed_seqs(df, log, version), "seq", "left_anti")
