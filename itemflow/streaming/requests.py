"""Streaming jobs that process raw requests and record each one exactly once.

The ``requests`` ledger is partitioned by ``outcome``. Its ``invalid`` partitions hold the quarantined requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.clock import local_stamp
from itemflow.operators.requests import (
    ACCEPTED,
    CREATE_NAMESPACE,
    classify_create_requests,
    classify_update_requests,
    select_created_items,
)
from itemflow.schemas import CREATE_REQUEST_SCHEMA, ITEM_SCHEMA, UPDATE_REQUEST_SCHEMA
from itemflow.sources.batches import BatchLog
from itemflow.sources.folders import join_path
from itemflow.streaming.items import StatusUpdateStream
from itemflow.streaming.job import StreamJob, get_processed_seqs

_OUTCOME_SCHEMA = "errors array<string>, outcome string"


class UpdateRequestStream(StreamJob):
    """Validate a stream of raw status requests and apply the accepted ones to the ``items`` table.

    Valid requests for unknown keys are stored in the ledger's ``outcome=unmatched`` partitions.
    """

    feeds = ("update_requests",)

    def __init__(self, spark: SparkSession, out_dir: str, items: DataFrame):
        super().__init__(spark, out_dir)
        self.items = StatusUpdateStream(spark, out_dir, items)
        schema = f"{UPDATE_REQUEST_SCHEMA}, status string, {_OUTCOME_SCHEMA}"
        self.ledger = BatchLog(
            spark, join_path(out_dir, "requests"), schema, split_by="outcome"
        )

    def prepare(self) -> None:
        self.items.prepare()

    def process(self, batch: DataFrame, version: int) -> None:
        # Updates never insert or delete keys, so any snapshot contains all of them.
        existing_items = self.items.table.snapshot(
            version, batch.select("item_id").distinct()
        )
        classified = classify_update_requests(existing_items, batch)
        new_requests = classified.join(
            get_processed_seqs(batch, self.ledger, version), "seq", "left_anti"
        )
        self.items.process(
            self.ledger.append(version, new_requests).where(
                F.col("outcome") == ACCEPTED
            ),
            version,
        )

    def result(self) -> DataFrame:
        """Return the ledger, with ``is_current`` flagging the requests whose values are currently in the table."""
        version = self.items.table.version()
        current_seqs = self.items.table.read(version + 1).select(
            F.col("last_seq").alias("seq"), F.lit(True).alias("is_held")
        )
        return (
            self.ledger.read(version + 1)
            .join(current_seqs.dropna(), "seq", "left")
            .select(
                "seq",
                "item_id",
                "outcome",
                "status",
                F.when(F.col("outcome") == ACCEPTED, local_stamp(F.col("ts"))).alias(
                    "updated_at"
                ),
                F.col("is_held").isNotNull().alias("is_current"),
            )
        )


class CreateRequestStream(StreamJob):
    """Build an append-only item table from a stream of create requests, with IDs that are stable across restarts."""

    feeds = ("create_requests",)

    def __init__(
        self, spark: SparkSession, out_dir: str, namespace: str = CREATE_NAMESPACE
    ):
        super().__init__(spark, out_dir)
        self.namespace = namespace
        schema = f"{CREATE_REQUEST_SCHEMA}, given_id string, {ITEM_SCHEMA}, {_OUTCOME_SCHEMA}"
        self.ledger = BatchLog(
            spark, join_path(out_dir, "requests"), schema, split_by="outcome"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        classified = classify_create_requests(batch, self.namespace)
        self.ledger.write(
            version,
            classified.join(
                get_processed_seqs(batch, self.ledger, version), "seq", "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        return select_created_items(self.ledger.read())
