"""Classify raw create and update requests, assigning each exactly one ``outcome``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.ids import deterministic_id
from itemflow.operators.lookup import join_lookup_table
from itemflow.operators.validation import (
    INVALID,
    VALID,
    validate_item_bodies,
    validate_update_bodies,
    is_valid,
    with_outcome,
    clear_valid_bodies,
)
from itemflow.plans.keyed_log import KeyedLog
from itemflow.schemas import ITEM_COLUMNS, VALUE_COLUMNS

ACCEPTED = "accepted"
UNMATCHED = "unmatched"
CREATE_NAMESPACE = "creates"


def classify_update_requests(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct update request with its ``status``, ``errors`` and ``outcome``.

    The outcome is 'invalid' if the body fails validation, else 'unmatched' for an unknown key, else 'accepted'.
    """
    validated = KeyedLog.of(requests).apply(
        lambda df: clear_valid_bodies(validate_update_bodies(df))
    )
    outcome = (
        F.when(~is_valid(), INVALID)
        .when(~F.col("found"), UNMATCHED)
        .otherwise(ACCEPTED)
    )
    return (
        join_lookup_table(validated.distinct(), items.select("item_id"))
        .rows()
        .select(
            "seq", "item_id", "ts", "body", "status", "errors", outcome.alias("outcome")
        )
    )


def classify_create_requests(
    requests: DataFrame, namespace: str = CREATE_NAMESPACE
) -> DataFrame:
    """Return each distinct create request with its item, ``errors`` and an ``outcome`` of 'valid' or 'invalid'.

    ``given_id`` is the key supplied in the body. A valid request without one gets a deterministic
    ``item_id``; feeds with independent ``seq`` counters need separate namespaces.
    """
    generated_id = F.when(is_valid(), deterministic_id(namespace, F.col("seq")))
    validated = clear_valid_bodies(validate_item_bodies(requests)).distinct()
    return with_outcome(
        validated.withColumns(
            {
                "given_id": F.col("item_id"),
                "item_id": F.coalesce("item_id", generated_id),
            }
        )
    )


def select_created_items(classified_requests: DataFrame) -> DataFrame:
    """Select the items from create requests classified as valid."""
    return classified_requests.where(F.col("outcome") == VALID).select(
        "seq", "given_id", *ITEM_COLUMNS
    )


def upsert_created_items(items: DataFrame, created_items: DataFrame) -> DataFrame:
    """Upsert created items, recording the lineage of each resulting row.

    ``source_seq`` identifies the latest request to write the row, if any. ``given_id`` is null only for
    keys generated in this run, i.e. those neither already stored nor supplied in a request.
    """
    stored = items.select(F.col("item_id").alias("given_id"), *ITEM_COLUMNS)
    upserts = (
        created_items.groupBy("item_id")
        .agg(
            F.max("given_id").alias("supplied_id"),
            F.max("seq").alias("source_seq"),
            F.max_by(F.struct(*VALUE_COLUMNS), "seq").alias("row"),
        )
        .join(stored.select("item_id", "given_id"), "item_id", "left")
        .select(
            F.coalesce("supplied_id", "given_id").alias("given_id"),
            "source_seq",
            "item_id",
            "row.*",
        )
    )
    unchanged = stored.join(
        created_items.select("item_id").distinct(), "item_id", "left_anti"
    )
    return upserts.unionByName(unchanged, allowMissingColumns=True)
